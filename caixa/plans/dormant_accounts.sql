-- dormant_accounts: reference result in DuckDB SQL over the raw bank tables.
SELECT num_conta, cod_agencia, saldo_disponivel FROM contas c
WHERE NOT EXISTS (SELECT 1 FROM transacoes t WHERE t.num_conta = c.num_conta)
