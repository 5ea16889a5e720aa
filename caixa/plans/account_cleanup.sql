-- account_cleanup: reference result in DuckDB SQL over the raw bank tables.
SELECT num_conta, cod_agencia, cod_cliente,
  CASE tipo_conta WHEN 'PF' THEN 'Pessoa Física' WHEN 'PJ' THEN 'Pessoa Jurídica' ELSE tipo_conta END AS tipo_conta,
  saldo_disponivel, data_abertura
FROM contas
