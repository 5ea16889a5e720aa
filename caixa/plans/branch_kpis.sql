-- branch_kpis: reference result in DuckDB SQL over the raw bank tables.
WITH acc AS (
  SELECT cod_agencia, avg(saldo_disponivel) AS saldo_medio, count(num_conta) AS num_contas
  FROM contas WHERE cod_agencia IS NOT NULL GROUP BY cod_agencia
), vol AS (
  SELECT c.cod_agencia, CASE WHEN count(*) > 0 THEN coalesce(sum(t.valor_transacao), 0.0) END AS volume_transacoes
  FROM transacoes t JOIN contas c ON t.num_conta = c.num_conta
  WHERE c.cod_agencia IS NOT NULL GROUP BY c.cod_agencia
)
SELECT a.cod_agencia, a.nome, a.endereco, a.cidade, CASE a.uf WHEN 'AC' THEN 'Acre' WHEN 'AL' THEN 'Alagoas' WHEN 'AP' THEN 'Amapá' WHEN 'AM' THEN 'Amazonas' WHEN 'BA' THEN 'Bahia' WHEN 'CE' THEN 'Ceará' WHEN 'DF' THEN 'Distrito Federal' WHEN 'ES' THEN 'Espírito Santo' WHEN 'GO' THEN 'Goiás' WHEN 'MA' THEN 'Maranhão' WHEN 'MT' THEN 'Mato Grosso' WHEN 'MS' THEN 'Mato Grosso do Sul' WHEN 'MG' THEN 'Minas Gerais' WHEN 'PA' THEN 'Pará' WHEN 'PB' THEN 'Paraíba' WHEN 'PR' THEN 'Paraná' WHEN 'PE' THEN 'Pernambuco' WHEN 'PI' THEN 'Piauí' WHEN 'RJ' THEN 'Rio de Janeiro' WHEN 'RN' THEN 'Rio Grande do Norte' WHEN 'RS' THEN 'Rio Grande do Sul' WHEN 'RO' THEN 'Rondônia' WHEN 'RR' THEN 'Roraima' WHEN 'SC' THEN 'Santa Catarina' WHEN 'SP' THEN 'São Paulo' WHEN 'SE' THEN 'Sergipe' WHEN 'TO' THEN 'Tocantins' ELSE a.uf END AS uf, a.data_abertura, a.tipo_agencia,
  acc.saldo_medio, acc.num_contas, vol.volume_transacoes
FROM agencias a LEFT JOIN acc ON a.cod_agencia = acc.cod_agencia LEFT JOIN vol ON a.cod_agencia = vol.cod_agencia
