-- deduplicate_transactions: reference result in DuckDB SQL over the raw bank tables.
SELECT DISTINCT cod_transacao, num_conta, data_transacao, valor_transacao FROM transacoes
