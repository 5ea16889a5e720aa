-- branch_approval_rates: reference result in DuckDB SQL over the raw bank tables.
WITH l AS (SELECT DISTINCT cod_colaborador, cod_agencia FROM colaborador_agencia),
g AS (
  SELECT l.cod_agencia, count(*) AS n, count(CASE WHEN p.status_proposta = 'Aprovada' THEN 1 END) AS k
  FROM propostas_credito p JOIN l ON p.cod_colaborador = l.cod_colaborador GROUP BY l.cod_agencia
)
SELECT a.cod_agencia, coalesce(g.n, 0) AS num_propostas, coalesce(g.k, 0) AS num_aprovadas,
  CASE WHEN g.n > 0 THEN 100.0 * g.k / g.n END AS taxa_aprovacao
FROM agencias a LEFT JOIN g ON a.cod_agencia = g.cod_agencia
