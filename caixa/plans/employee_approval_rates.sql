-- employee_approval_rates: reference result in DuckDB SQL over the raw bank tables.
SELECT cod_colaborador, count(CASE WHEN status_proposta = 'Aprovada' THEN 1 END) AS num_aprovadas,
  count(*) AS total_propostas, count(CASE WHEN status_proposta = 'Aprovada' THEN 1 END) * 100.0 / count(*) AS taxa_aprovacao_colab
FROM propostas_credito WHERE cod_colaborador IS NOT NULL GROUP BY cod_colaborador
