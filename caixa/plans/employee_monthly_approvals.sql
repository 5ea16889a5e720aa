-- employee_monthly_approvals: reference result in DuckDB SQL over the raw bank tables.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(data_entrada_proposta, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN strftime(try_strptime(data_entrada_proposta, '%Y-%m-%d %H:%M:%S'), '%Y-%m') END AS mes_entrada
  FROM propostas_credito
)
SELECT cod_colaborador, mes_entrada, count(*) AS total_propostas,
  count(CASE WHEN status_proposta = 'Aprovada' THEN 1 END) AS num_aprovadas,
  count(CASE WHEN status_proposta = 'Aprovada' THEN 1 END) * 100.0 / count(*) AS taxa_aprovacao
FROM p WHERE mes_entrada IS NOT NULL AND cod_colaborador IS NOT NULL GROUP BY 1, 2
