-- deduplicate_customers: reference result in DuckDB SQL over the raw bank tables.
SELECT DISTINCT cod_cliente, primeiro_nome, ultimo_nome, tipo_cliente, cpf, email, endereco,
  data_inclusao, data_nascimento FROM clientes
