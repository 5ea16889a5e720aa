-- branch_account_type_mix: reference result in DuckDB SQL over the raw bank tables.
SELECT cod_agencia,
  CASE tipo_conta WHEN 'PF' THEN 'Pessoa Física' WHEN 'PJ' THEN 'Pessoa Jurídica' ELSE tipo_conta END AS tipo_conta,
  count(*) AS num_contas, sum(saldo_disponivel) AS saldo_total,
  count(CASE WHEN saldo_disponivel < 0 THEN 1 END) AS num_negativos
FROM contas WHERE cod_agencia IS NOT NULL GROUP BY 1, 2
