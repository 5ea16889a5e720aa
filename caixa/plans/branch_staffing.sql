-- branch_staffing: reference result in DuckDB SQL over the raw bank tables.
WITH l AS (SELECT DISTINCT cod_colaborador, cod_agencia FROM colaborador_agencia),
e AS (SELECT cod_colaborador, CAST(floor(datediff('day', CASE WHEN regexp_full_match(data_nascimento, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_nascimento, '%d/%m/%Y')::DATE END, DATE '2025-01-01') / 365) AS BIGINT) AS idade FROM colaboradores),
g AS (
  SELECT l.cod_agencia, count(DISTINCT l.cod_colaborador) AS n, avg(e.idade) AS idade_media
  FROM l LEFT JOIN e ON l.cod_colaborador = e.cod_colaborador GROUP BY l.cod_agencia
)
SELECT a.cod_agencia, coalesce(g.n, 0) AS num_colaboradores, g.idade_media
FROM agencias a LEFT JOIN g ON a.cod_agencia = g.cod_agencia
