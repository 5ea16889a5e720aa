-- account_month_end_balances: reference result in DuckDB SQL over the raw bank tables.
WITH t AS (
  SELECT num_conta, strftime(timezone('UTC', ts_utc), '%Y-%m') AS mes, CAST(valor_transacao AS DECIMAL(30, 6)) AS v
  FROM (SELECT *, CASE WHEN regexp_full_match(data_transacao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?')
         THEN try_cast(CASE WHEN regexp_matches(data_transacao, '^\d{4}-\d{2}-\d{2}[Z+-]')
                              THEN substr(data_transacao, 1, 10) || ' 00:00:00' || replace(substr(data_transacao, 11), 'Z', '+00:00')
                            WHEN regexp_matches(data_transacao, '(Z|[+-]\d{2}:\d{2})$') THEN data_transacao
                            WHEN length(data_transacao) = 10 THEN data_transacao || ' 00:00:00+00:00'
                            ELSE data_transacao || '+00:00' END AS TIMESTAMPTZ) END AS ts_utc FROM (SELECT DISTINCT * FROM transacoes))
  WHERE ts_utc < TIMESTAMPTZ '2025-01-01 00:00:00+00:00' AND valor_transacao IS NOT NULL
),
m AS (SELECT strftime(d, '%Y-%m') AS mes FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(d)),
s AS (
  SELECT c.num_conta, c.saldo_disponivel, m.mes, coalesce(sum(t.v), 0) AS v
  FROM contas c CROSS JOIN m LEFT JOIN t ON t.num_conta = c.num_conta AND t.mes = m.mes GROUP BY ALL
)
SELECT num_conta, mes, CAST(v AS DOUBLE) AS movimento,
  CAST(CAST(saldo_disponivel AS DECIMAL(30, 6)) - coalesce(sum(v) OVER (
    PARTITION BY num_conta ORDER BY mes ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS DOUBLE) AS saldo_fim_mes
FROM s
