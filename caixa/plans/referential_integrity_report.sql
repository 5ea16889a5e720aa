-- referential_integrity_report: reference result in DuckDB SQL over the raw bank tables.
SELECT 'contas.cod_agencia->agencias.cod_agencia' AS reference, count(*) AS num_rows,
  count(*) FILTER (WHERE c.cod_agencia IS NULL) AS num_null,
  count(*) FILTER (WHERE c.cod_agencia IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agencias WHERE agencias.cod_agencia = c.cod_agencia)) AS num_orphan,
  count(DISTINCT CASE WHEN c.cod_agencia IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agencias WHERE agencias.cod_agencia = c.cod_agencia) THEN c.cod_agencia END) AS num_orphan_values
FROM contas c
UNION ALL
SELECT 'contas.cod_cliente->clientes.cod_cliente' AS reference, count(*) AS num_rows,
  count(*) FILTER (WHERE c.cod_cliente IS NULL) AS num_null,
  count(*) FILTER (WHERE c.cod_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes WHERE clientes.cod_cliente = c.cod_cliente)) AS num_orphan,
  count(DISTINCT CASE WHEN c.cod_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes WHERE clientes.cod_cliente = c.cod_cliente) THEN c.cod_cliente END) AS num_orphan_values
FROM contas c
UNION ALL
SELECT 'transacoes.num_conta->contas.num_conta' AS reference, count(*) AS num_rows,
  count(*) FILTER (WHERE c.num_conta IS NULL) AS num_null,
  count(*) FILTER (WHERE c.num_conta IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contas WHERE contas.num_conta = c.num_conta)) AS num_orphan,
  count(DISTINCT CASE WHEN c.num_conta IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contas WHERE contas.num_conta = c.num_conta) THEN c.num_conta END) AS num_orphan_values
FROM transacoes c
UNION ALL
SELECT 'propostas_credito.cod_cliente->clientes.cod_cliente' AS reference, count(*) AS num_rows,
  count(*) FILTER (WHERE c.cod_cliente IS NULL) AS num_null,
  count(*) FILTER (WHERE c.cod_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes WHERE clientes.cod_cliente = c.cod_cliente)) AS num_orphan,
  count(DISTINCT CASE WHEN c.cod_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes WHERE clientes.cod_cliente = c.cod_cliente) THEN c.cod_cliente END) AS num_orphan_values
FROM propostas_credito c
UNION ALL
SELECT 'propostas_credito.cod_colaborador->colaboradores.cod_colaborador' AS reference, count(*) AS num_rows,
  count(*) FILTER (WHERE c.cod_colaborador IS NULL) AS num_null,
  count(*) FILTER (WHERE c.cod_colaborador IS NOT NULL AND NOT EXISTS (SELECT 1 FROM colaboradores WHERE colaboradores.cod_colaborador = c.cod_colaborador)) AS num_orphan,
  count(DISTINCT CASE WHEN c.cod_colaborador IS NOT NULL AND NOT EXISTS (SELECT 1 FROM colaboradores WHERE colaboradores.cod_colaborador = c.cod_colaborador) THEN c.cod_colaborador END) AS num_orphan_values
FROM propostas_credito c
UNION ALL
SELECT 'colaborador_agencia.cod_colaborador->colaboradores.cod_colaborador' AS reference, count(*) AS num_rows,
  count(*) FILTER (WHERE c.cod_colaborador IS NULL) AS num_null,
  count(*) FILTER (WHERE c.cod_colaborador IS NOT NULL AND NOT EXISTS (SELECT 1 FROM colaboradores WHERE colaboradores.cod_colaborador = c.cod_colaborador)) AS num_orphan,
  count(DISTINCT CASE WHEN c.cod_colaborador IS NOT NULL AND NOT EXISTS (SELECT 1 FROM colaboradores WHERE colaboradores.cod_colaborador = c.cod_colaborador) THEN c.cod_colaborador END) AS num_orphan_values
FROM colaborador_agencia c
UNION ALL
SELECT 'colaborador_agencia.cod_agencia->agencias.cod_agencia' AS reference, count(*) AS num_rows,
  count(*) FILTER (WHERE c.cod_agencia IS NULL) AS num_null,
  count(*) FILTER (WHERE c.cod_agencia IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agencias WHERE agencias.cod_agencia = c.cod_agencia)) AS num_orphan,
  count(DISTINCT CASE WHEN c.cod_agencia IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agencias WHERE agencias.cod_agencia = c.cod_agencia) THEN c.cod_agencia END) AS num_orphan_values
FROM colaborador_agencia c
