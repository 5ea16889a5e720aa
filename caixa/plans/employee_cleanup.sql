-- employee_cleanup: reference result in DuckDB SQL over the raw bank tables.
SELECT cod_colaborador, primeiro_nome || ' ' || ultimo_nome AS nome_completo, email, cpf, data_nascimento, endereco, cep
FROM colaboradores
