-- top_accounts_by_volume: reference result in DuckDB SQL over the raw bank tables.
WITH a AS (
  SELECT num_conta, coalesce(sum(abs(valor_transacao)), 0.0) AS volume_absoluto
  FROM transacoes WHERE num_conta IS NOT NULL GROUP BY num_conta
)
SELECT num_conta, volume_absoluto,
  row_number() OVER (ORDER BY volume_absoluto DESC, num_conta ASC) AS posicao
FROM a QUALIFY posicao <= 100
