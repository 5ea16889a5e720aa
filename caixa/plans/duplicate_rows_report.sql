-- duplicate_rows_report: reference result in DuckDB SQL over the raw bank tables.
SELECT 'agencias' AS table_name, (SELECT count(*) FROM agencias) AS num_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM agencias)) AS num_distinct_rows,
  (SELECT count(*) FROM agencias) - (SELECT count(*) FROM (SELECT DISTINCT * FROM agencias)) AS num_repeated,
  (SELECT count(*) FROM (SELECT cod_agencia FROM (SELECT DISTINCT * FROM agencias) WHERE cod_agencia IS NOT NULL GROUP BY cod_agencia HAVING count(*) >= 2)) AS num_conflicting_keys
UNION ALL
SELECT 'clientes' AS table_name, (SELECT count(*) FROM clientes) AS num_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM clientes)) AS num_distinct_rows,
  (SELECT count(*) FROM clientes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clientes)) AS num_repeated,
  (SELECT count(*) FROM (SELECT cod_cliente FROM (SELECT DISTINCT * FROM clientes) WHERE cod_cliente IS NOT NULL GROUP BY cod_cliente HAVING count(*) >= 2)) AS num_conflicting_keys
UNION ALL
SELECT 'colaborador_agencia' AS table_name, (SELECT count(*) FROM colaborador_agencia) AS num_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM colaborador_agencia)) AS num_distinct_rows,
  (SELECT count(*) FROM colaborador_agencia) - (SELECT count(*) FROM (SELECT DISTINCT * FROM colaborador_agencia)) AS num_repeated,
  (SELECT count(*) FROM (SELECT cod_colaborador FROM (SELECT DISTINCT * FROM colaborador_agencia) WHERE cod_colaborador IS NOT NULL GROUP BY cod_colaborador HAVING count(*) >= 2)) AS num_conflicting_keys
UNION ALL
SELECT 'colaboradores' AS table_name, (SELECT count(*) FROM colaboradores) AS num_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM colaboradores)) AS num_distinct_rows,
  (SELECT count(*) FROM colaboradores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM colaboradores)) AS num_repeated,
  (SELECT count(*) FROM (SELECT cod_colaborador FROM (SELECT DISTINCT * FROM colaboradores) WHERE cod_colaborador IS NOT NULL GROUP BY cod_colaborador HAVING count(*) >= 2)) AS num_conflicting_keys
UNION ALL
SELECT 'contas' AS table_name, (SELECT count(*) FROM contas) AS num_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM contas)) AS num_distinct_rows,
  (SELECT count(*) FROM contas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contas)) AS num_repeated,
  (SELECT count(*) FROM (SELECT num_conta FROM (SELECT DISTINCT * FROM contas) WHERE num_conta IS NOT NULL GROUP BY num_conta HAVING count(*) >= 2)) AS num_conflicting_keys
UNION ALL
SELECT 'propostas_credito' AS table_name, (SELECT count(*) FROM propostas_credito) AS num_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM propostas_credito)) AS num_distinct_rows,
  (SELECT count(*) FROM propostas_credito) - (SELECT count(*) FROM (SELECT DISTINCT * FROM propostas_credito)) AS num_repeated,
  (SELECT count(*) FROM (SELECT cod_proposta FROM (SELECT DISTINCT * FROM propostas_credito) WHERE cod_proposta IS NOT NULL GROUP BY cod_proposta HAVING count(*) >= 2)) AS num_conflicting_keys
UNION ALL
SELECT 'transacoes' AS table_name, (SELECT count(*) FROM transacoes) AS num_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM transacoes)) AS num_distinct_rows,
  (SELECT count(*) FROM transacoes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transacoes)) AS num_repeated,
  (SELECT count(*) FROM (SELECT cod_transacao FROM (SELECT DISTINCT * FROM transacoes) WHERE cod_transacao IS NOT NULL GROUP BY cod_transacao HAVING count(*) >= 2)) AS num_conflicting_keys
