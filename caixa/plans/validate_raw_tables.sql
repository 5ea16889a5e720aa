-- validate_raw_tables: reference result in DuckDB SQL over the raw bank tables.
SELECT DISTINCT * FROM (
SELECT 'transacoes' AS table_name, cod_transacao AS record_id, 'null_account' AS reason FROM transacoes x WHERE num_conta IS NULL
UNION ALL
SELECT 'transacoes' AS table_name, cod_transacao AS record_id, 'unknown_account' AS reason FROM transacoes x WHERE num_conta IS NOT NULL AND num_conta NOT IN (SELECT num_conta FROM contas WHERE num_conta IS NOT NULL)
UNION ALL
SELECT 'transacoes' AS table_name, cod_transacao AS record_id, 'bad_time' AS reason FROM transacoes x WHERE (CASE WHEN regexp_full_match(data_transacao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?')
         THEN try_cast(CASE WHEN regexp_matches(data_transacao, '^\d{4}-\d{2}-\d{2}[Z+-]')
                              THEN substr(data_transacao, 1, 10) || ' 00:00:00' || replace(substr(data_transacao, 11), 'Z', '+00:00')
                            WHEN regexp_matches(data_transacao, '(Z|[+-]\d{2}:\d{2})$') THEN data_transacao
                            WHEN length(data_transacao) = 10 THEN data_transacao || ' 00:00:00+00:00'
                            ELSE data_transacao || '+00:00' END AS TIMESTAMPTZ) END) IS NULL
UNION ALL
SELECT 'transacoes' AS table_name, cod_transacao AS record_id, 'null_amount' AS reason FROM transacoes x WHERE valor_transacao IS NULL
UNION ALL
SELECT 'propostas_credito' AS table_name, cod_proposta AS record_id, 'null_customer' AS reason FROM propostas_credito x WHERE cod_cliente IS NULL
UNION ALL
SELECT 'propostas_credito' AS table_name, cod_proposta AS record_id, 'unknown_customer' AS reason FROM propostas_credito x WHERE cod_cliente IS NOT NULL AND cod_cliente NOT IN (SELECT cod_cliente FROM clientes WHERE cod_cliente IS NOT NULL)
UNION ALL
SELECT 'propostas_credito' AS table_name, cod_proposta AS record_id, 'null_employee' AS reason FROM propostas_credito x WHERE cod_colaborador IS NULL
UNION ALL
SELECT 'propostas_credito' AS table_name, cod_proposta AS record_id, 'unknown_employee' AS reason FROM propostas_credito x WHERE cod_colaborador IS NOT NULL AND cod_colaborador NOT IN (SELECT cod_colaborador FROM colaboradores WHERE cod_colaborador IS NOT NULL)
UNION ALL
SELECT 'propostas_credito' AS table_name, cod_proposta AS record_id, 'null_status' AS reason FROM propostas_credito x WHERE status_proposta IS NULL
UNION ALL
SELECT 'propostas_credito' AS table_name, cod_proposta AS record_id, 'null_amount' AS reason FROM propostas_credito x WHERE valor_proposta IS NULL
UNION ALL
SELECT 'contas' AS table_name, num_conta AS record_id, 'null_branch' AS reason FROM contas x WHERE cod_agencia IS NULL
UNION ALL
SELECT 'contas' AS table_name, num_conta AS record_id, 'unknown_branch' AS reason FROM contas x WHERE cod_agencia IS NOT NULL AND cod_agencia NOT IN (SELECT cod_agencia FROM agencias WHERE cod_agencia IS NOT NULL)
UNION ALL
SELECT 'contas' AS table_name, num_conta AS record_id, 'null_balance' AS reason FROM contas x WHERE saldo_disponivel IS NULL
)
