-- proposal_status_by_month: reference result in DuckDB SQL over the raw bank tables.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(data_entrada_proposta, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN strftime(try_strptime(data_entrada_proposta, '%Y-%m-%d %H:%M:%S'), '%Y-%m') END AS mes_entrada
  FROM propostas_credito
)
SELECT mes_entrada, status_proposta, count(*) AS num_propostas, coalesce(sum(valor_proposta), 0.0) AS valor_total
FROM p WHERE mes_entrada IS NOT NULL AND status_proposta IS NOT NULL GROUP BY 1, 2
