-- unparseable_values_report: reference result in DuckDB SQL over the raw bank tables.
SELECT 'agencias' AS table_name, 'data_abertura' AS column_name, count(*) AS num_rows,
  count(*) FILTER (WHERE (data_abertura IS NULL OR regexp_full_match(data_abertura, '[ \t\n\x0B\f\r]*'))) AS num_missing,
  count(*) FILTER (WHERE NOT (data_abertura IS NULL OR regexp_full_match(data_abertura, '[ \t\n\x0B\f\r]*')) AND (CASE WHEN regexp_full_match(data_abertura, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_abertura, '%d/%m/%Y')::DATE END) IS NULL) AS num_invalid
FROM agencias
UNION ALL
SELECT 'clientes' AS table_name, 'data_nascimento' AS column_name, count(*) AS num_rows,
  count(*) FILTER (WHERE (data_nascimento IS NULL OR regexp_full_match(data_nascimento, '[ \t\n\x0B\f\r]*'))) AS num_missing,
  count(*) FILTER (WHERE NOT (data_nascimento IS NULL OR regexp_full_match(data_nascimento, '[ \t\n\x0B\f\r]*')) AND (CASE WHEN regexp_full_match(data_nascimento, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_nascimento, '%d/%m/%Y')::DATE END) IS NULL) AS num_invalid
FROM clientes
UNION ALL
SELECT 'clientes' AS table_name, 'data_inclusao' AS column_name, count(*) AS num_rows,
  count(*) FILTER (WHERE (data_inclusao IS NULL OR regexp_full_match(data_inclusao, '[ \t\n\x0B\f\r]*'))) AS num_missing,
  count(*) FILTER (WHERE NOT (data_inclusao IS NULL OR regexp_full_match(data_inclusao, '[ \t\n\x0B\f\r]*')) AND (CASE WHEN regexp_full_match(data_inclusao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?')
         THEN try_cast(CASE WHEN regexp_matches(data_inclusao, '^\d{4}-\d{2}-\d{2}[Z+-]')
                              THEN substr(data_inclusao, 1, 10) || ' 00:00:00' || replace(substr(data_inclusao, 11), 'Z', '+00:00')
                            WHEN regexp_matches(data_inclusao, '(Z|[+-]\d{2}:\d{2})$') THEN data_inclusao
                            WHEN length(data_inclusao) = 10 THEN data_inclusao || ' 00:00:00+00:00'
                            ELSE data_inclusao || '+00:00' END AS TIMESTAMPTZ) END) IS NULL) AS num_invalid
FROM clientes
UNION ALL
SELECT 'colaboradores' AS table_name, 'data_nascimento' AS column_name, count(*) AS num_rows,
  count(*) FILTER (WHERE (data_nascimento IS NULL OR regexp_full_match(data_nascimento, '[ \t\n\x0B\f\r]*'))) AS num_missing,
  count(*) FILTER (WHERE NOT (data_nascimento IS NULL OR regexp_full_match(data_nascimento, '[ \t\n\x0B\f\r]*')) AND (CASE WHEN regexp_full_match(data_nascimento, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_nascimento, '%d/%m/%Y')::DATE END) IS NULL) AS num_invalid
FROM colaboradores
UNION ALL
SELECT 'contas' AS table_name, 'data_abertura' AS column_name, count(*) AS num_rows,
  count(*) FILTER (WHERE (data_abertura IS NULL OR regexp_full_match(data_abertura, '[ \t\n\x0B\f\r]*'))) AS num_missing,
  count(*) FILTER (WHERE NOT (data_abertura IS NULL OR regexp_full_match(data_abertura, '[ \t\n\x0B\f\r]*')) AND (CASE WHEN regexp_full_match(data_abertura, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_abertura, '%Y-%m-%d') END) IS NULL) AS num_invalid
FROM contas
UNION ALL
SELECT 'propostas_credito' AS table_name, 'data_entrada_proposta' AS column_name, count(*) AS num_rows,
  count(*) FILTER (WHERE (data_entrada_proposta IS NULL OR regexp_full_match(data_entrada_proposta, '[ \t\n\x0B\f\r]*'))) AS num_missing,
  count(*) FILTER (WHERE NOT (data_entrada_proposta IS NULL OR regexp_full_match(data_entrada_proposta, '[ \t\n\x0B\f\r]*')) AND (CASE WHEN regexp_full_match(data_entrada_proposta, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(data_entrada_proposta, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS num_invalid
FROM propostas_credito
UNION ALL
SELECT 'transacoes' AS table_name, 'data_transacao' AS column_name, count(*) AS num_rows,
  count(*) FILTER (WHERE (data_transacao IS NULL OR regexp_full_match(data_transacao, '[ \t\n\x0B\f\r]*'))) AS num_missing,
  count(*) FILTER (WHERE NOT (data_transacao IS NULL OR regexp_full_match(data_transacao, '[ \t\n\x0B\f\r]*')) AND (CASE WHEN regexp_full_match(data_transacao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?')
         THEN try_cast(CASE WHEN regexp_matches(data_transacao, '^\d{4}-\d{2}-\d{2}[Z+-]')
                              THEN substr(data_transacao, 1, 10) || ' 00:00:00' || replace(substr(data_transacao, 11), 'Z', '+00:00')
                            WHEN regexp_matches(data_transacao, '(Z|[+-]\d{2}:\d{2})$') THEN data_transacao
                            WHEN length(data_transacao) = 10 THEN data_transacao || ' 00:00:00+00:00'
                            ELSE data_transacao || '+00:00' END AS TIMESTAMPTZ) END) IS NULL) AS num_invalid
FROM transacoes
