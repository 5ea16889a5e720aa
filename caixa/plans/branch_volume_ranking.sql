-- branch_volume_ranking: reference result in DuckDB SQL over the raw bank tables.
WITH vol AS (
  SELECT c.cod_agencia, coalesce(sum(t.valor_transacao), 0.0) AS volume_transacoes
  FROM transacoes t JOIN contas c ON t.num_conta = c.num_conta
  WHERE c.cod_agencia IN (SELECT cod_agencia FROM agencias) GROUP BY c.cod_agencia
)
SELECT cod_agencia, volume_transacoes, rank() OVER (ORDER BY volume_transacoes DESC) AS posicao FROM vol
