-- accounts_with_branch: reference result in DuckDB SQL over the raw bank tables.
SELECT c.num_conta, c.cod_agencia, c.cod_cliente, c.tipo_conta, c.saldo_disponivel,
  c.data_abertura AS data_abertura_x, a.nome, a.endereco, a.cidade, a.uf, a.data_abertura AS data_abertura_y, a.tipo_agencia
FROM contas c LEFT JOIN agencias a ON c.cod_agencia = a.cod_agencia
