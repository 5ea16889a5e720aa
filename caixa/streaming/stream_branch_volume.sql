-- stream_branch_volume: reference result in DuckDB SQL over the raw bank tables.
SELECT c.cod_agencia, count(*) AS num_transacoes,
  coalesce(sum(t.valor_transacao), 0.0) AS volume_transacoes
FROM transacoes t JOIN contas c ON t.num_conta = c.num_conta
WHERE c.cod_agencia IS NOT NULL GROUP BY c.cod_agencia
