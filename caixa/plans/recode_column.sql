-- recode_column: reference result in DuckDB SQL over the raw bank tables.
SELECT cod_proposta,
  CASE status_proposta WHEN 'Aprovada' THEN 'approved' WHEN 'Reprovada' THEN 'rejected' ELSE status_proposta END AS status_proposta
FROM propostas_credito
