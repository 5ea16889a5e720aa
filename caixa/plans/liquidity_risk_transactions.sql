-- liquidity_risk_transactions: reference result in DuckDB SQL over the raw bank tables.
WITH r AS (
  SELECT t.cod_transacao, t.num_conta, t.valor_transacao, c.saldo_disponivel,
    abs(t.valor_transacao) / CASE WHEN c.saldo_disponivel = 0 THEN 0.000001 ELSE c.saldo_disponivel END AS valor_vs_saldo
  FROM transacoes t JOIN contas c ON t.num_conta = c.num_conta
)
SELECT * FROM r WHERE valor_vs_saldo >= 1.0
