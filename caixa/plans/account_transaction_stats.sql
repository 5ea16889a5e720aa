-- account_transaction_stats: reference result in DuckDB SQL over the raw bank tables.
SELECT num_conta, avg(valor_transacao) AS valor_medio_conta, count(*) AS freq_transacoes
FROM transacoes WHERE num_conta IS NOT NULL GROUP BY num_conta
