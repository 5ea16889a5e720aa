-- transaction_velocity: reference result in DuckDB SQL over the raw bank tables.
WITH t AS (
  SELECT cod_transacao, num_conta, ts_utc AS ts, coalesce(abs(valor_transacao), 0) AS v
  FROM (SELECT *, CASE WHEN regexp_full_match(data_transacao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?')
         THEN try_cast(CASE WHEN regexp_matches(data_transacao, '^\d{4}-\d{2}-\d{2}[Z+-]')
                              THEN substr(data_transacao, 1, 10) || ' 00:00:00' || replace(substr(data_transacao, 11), 'Z', '+00:00')
                            WHEN regexp_matches(data_transacao, '(Z|[+-]\d{2}:\d{2})$') THEN data_transacao
                            WHEN length(data_transacao) = 10 THEN data_transacao || ' 00:00:00+00:00'
                            ELSE data_transacao || '+00:00' END AS TIMESTAMPTZ) END AS ts_utc FROM (SELECT DISTINCT * FROM transacoes))
  WHERE num_conta IS NOT NULL AND ts_utc IS NOT NULL
)
SELECT cod_transacao, num_conta, ts AS data_transacao, count(*) OVER w AS num_24h, sum(v) OVER w AS volume_24h
FROM t WINDOW w AS (PARTITION BY num_conta ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
