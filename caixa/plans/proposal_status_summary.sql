-- proposal_status_summary: reference result in DuckDB SQL over the raw bank tables.
SELECT status_proposta, count(*) AS num_propostas, coalesce(sum(valor_proposta), 0.0) AS valor_total,
  avg(valor_proposta) AS valor_medio
FROM propostas_credito GROUP BY status_proposta
