-- status_customer_means: reference result in DuckDB SQL over the raw bank tables.
SELECT status_proposta, cod_cliente, avg(valor_proposta) AS media_status_cliente
FROM propostas_credito WHERE status_proposta IS NOT NULL AND cod_cliente IS NOT NULL GROUP BY 1, 2
