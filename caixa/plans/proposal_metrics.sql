-- proposal_metrics: reference result in DuckDB SQL over the raw bank tables.
WITH emp AS (
  SELECT cod_colaborador, count(CASE WHEN status_proposta = 'Aprovada' THEN 1 END) * 100.0 / count(*) AS r
  FROM propostas_credito WHERE cod_colaborador IS NOT NULL GROUP BY cod_colaborador
), cli AS (
  SELECT cod_cliente, count(CASE WHEN status_proposta = 'Aprovada' THEN 1 END) * 100.0 / count(*) AS r, count(*) AS n
  FROM propostas_credito WHERE cod_cliente IS NOT NULL GROUP BY cod_cliente
), sc AS (
  SELECT status_proposta, cod_cliente, avg(valor_proposta) AS m
  FROM propostas_credito WHERE cod_cliente IS NOT NULL AND status_proposta IS NOT NULL
  GROUP BY status_proposta, cod_cliente
)
SELECT p.cod_proposta, p.cod_cliente, p.cod_colaborador, p.data_entrada_proposta, p.taxa_juros_mensal,
  p.valor_proposta, p.quantidade_parcelas, p.status_proposta,
  CASE WHEN p.status_proposta = 'Aprovada' THEN emp.r ELSE 0.0 END AS taxa_aprovacao_colab,
  CASE WHEN p.status_proposta = 'Aprovada' THEN cli.r ELSE 0.0 END AS taxa_aprovacao_cliente,
  sc.m AS media_status_cliente, cli.n AS total_propostas_cliente,
  p.valor_proposta - sc.m AS diferenca_media_cliente
FROM propostas_credito p
LEFT JOIN emp ON p.cod_colaborador = emp.cod_colaborador
LEFT JOIN cli ON p.cod_cliente = cli.cod_cliente
LEFT JOIN sc ON p.cod_cliente = sc.cod_cliente AND p.status_proposta = sc.status_proposta
