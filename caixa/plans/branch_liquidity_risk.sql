-- branch_liquidity_risk: reference result in DuckDB SQL over the raw bank tables.
WITH r AS (
  SELECT c.cod_agencia,
    abs(t.valor_transacao) / CASE WHEN c.saldo_disponivel = 0 THEN 0.000001 ELSE c.saldo_disponivel END AS x
  FROM transacoes t JOIN contas c ON t.num_conta = c.num_conta
), g AS (
  SELECT cod_agencia, count(*) AS n, count(CASE WHEN x >= 1.0 THEN 1 END) AS k
  FROM r WHERE x IS NOT NULL GROUP BY cod_agencia
)
SELECT a.cod_agencia, coalesce(g.n, 0) AS num_transacoes, coalesce(g.k, 0) AS num_risco,
  CASE WHEN g.n > 0 THEN 100.0 * g.k / g.n END AS taxa_risco
FROM agencias a LEFT JOIN g ON a.cod_agencia = g.cod_agencia
