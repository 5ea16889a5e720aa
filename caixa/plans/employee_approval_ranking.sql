-- employee_approval_ranking: reference result in DuckDB SQL over the raw bank tables.
WITH s AS (
  SELECT cod_colaborador, count(*) AS total_propostas,
    count(CASE WHEN status_proposta = 'Aprovada' THEN 1 END) * 100.0 / count(*) AS taxa_aprovacao_colab
  FROM propostas_credito WHERE cod_colaborador IS NOT NULL GROUP BY cod_colaborador
), l AS (SELECT DISTINCT cod_colaborador, cod_agencia FROM colaborador_agencia)
SELECT l.cod_agencia, s.cod_colaborador, s.total_propostas, s.taxa_aprovacao_colab,
  row_number() OVER (PARTITION BY l.cod_agencia ORDER BY s.taxa_aprovacao_colab DESC, s.total_propostas DESC, s.cod_colaborador) AS posicao
FROM s JOIN l ON s.cod_colaborador = l.cod_colaborador
