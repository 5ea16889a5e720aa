-- account_monthly_summary: reference result in DuckDB SQL over the raw bank tables.
WITH t AS (
  SELECT *, ts_utc AS ts, coalesce(strftime(timezone('UTC', ts_utc), '%Y-%m'), 'NaT') AS mes_ano, CASE WHEN valor_transacao > 1000000 THEN 1000000.0 WHEN valor_transacao < -1000000 THEN -1000000.0 ELSE valor_transacao END AS valor_cortado
  FROM (SELECT *, CASE WHEN regexp_full_match(data_transacao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?')
         THEN try_cast(CASE WHEN regexp_matches(data_transacao, '^\d{4}-\d{2}-\d{2}[Z+-]')
                              THEN substr(data_transacao, 1, 10) || ' 00:00:00' || replace(substr(data_transacao, 11), 'Z', '+00:00')
                            WHEN regexp_matches(data_transacao, '(Z|[+-]\d{2}:\d{2})$') THEN data_transacao
                            WHEN length(data_transacao) = 10 THEN data_transacao || ' 00:00:00+00:00'
                            ELSE data_transacao || '+00:00' END AS TIMESTAMPTZ) END AS ts_utc FROM transacoes)
)
SELECT num_conta, mes_ano, count(*) AS num_transacoes, coalesce(sum(valor_cortado), 0.0) AS valor_total,
  coalesce(sum(CASE WHEN valor_cortado < 0 THEN valor_cortado END), 0.0) AS valor_debitos,
  coalesce(sum(CASE WHEN valor_cortado > 0 THEN valor_cortado END), 0.0) AS valor_creditos
FROM t WHERE num_conta IS NOT NULL GROUP BY num_conta, mes_ano
