-- employee_branch_passthrough: reference result in DuckDB SQL over the raw bank tables.
SELECT cod_colaborador, cod_agencia FROM colaborador_agencia
