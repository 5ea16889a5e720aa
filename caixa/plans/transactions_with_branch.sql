-- transactions_with_branch: reference result in DuckDB SQL over the raw bank tables.
SELECT t.cod_transacao, t.num_conta, t.data_transacao, t.valor_transacao, c.cod_agencia,
  c.saldo_disponivel, a.nome AS nome_agencia, a.uf, a.tipo_agencia
FROM transacoes t LEFT JOIN contas c ON t.num_conta = c.num_conta
LEFT JOIN agencias a ON c.cod_agencia = a.cod_agencia
