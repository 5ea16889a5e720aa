-- proposal_account_activity: reference result in DuckDB SQL over the raw bank tables.
WITH t AS (
  SELECT c.cod_cliente, epoch_us(ts_utc) AS ts, coalesce(valor_transacao, 0) AS v
  FROM (SELECT *, CASE WHEN regexp_full_match(data_transacao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?')
         THEN try_cast(CASE WHEN regexp_matches(data_transacao, '^\d{4}-\d{2}-\d{2}[Z+-]')
                              THEN substr(data_transacao, 1, 10) || ' 00:00:00' || replace(substr(data_transacao, 11), 'Z', '+00:00')
                            WHEN regexp_matches(data_transacao, '(Z|[+-]\d{2}:\d{2})$') THEN data_transacao
                            WHEN length(data_transacao) = 10 THEN data_transacao || ' 00:00:00+00:00'
                            ELSE data_transacao || '+00:00' END AS TIMESTAMPTZ) END AS ts_utc FROM (SELECT DISTINCT * FROM transacoes)) x
  JOIN (SELECT DISTINCT * FROM contas) c USING (num_conta)
  WHERE ts_utc IS NOT NULL
), p AS (
  SELECT cod_proposta, cod_cliente, CASE WHEN regexp_full_match(data_entrada_proposta, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN epoch_us(try_cast(data_entrada_proposta AS TIMESTAMP)) END AS entrada
  FROM (SELECT DISTINCT * FROM propostas_credito)
)
SELECT cod_proposta,
  CASE WHEN p.cod_cliente IS NOT NULL AND entrada IS NOT NULL THEN count(t.ts) END AS num_transacoes_90d,
  CASE WHEN p.cod_cliente IS NOT NULL AND entrada IS NOT NULL THEN coalesce(sum(greatest(v, 0)), 0) END AS entradas_90d,
  CASE WHEN p.cod_cliente IS NOT NULL AND entrada IS NOT NULL THEN coalesce(sum(greatest(-v, 0)), 0) END AS saidas_90d
FROM p LEFT JOIN t ON t.cod_cliente = p.cod_cliente AND ts < entrada AND ts >= entrada - 90 * 86400000000
GROUP BY cod_proposta, p.cod_cliente, entrada
