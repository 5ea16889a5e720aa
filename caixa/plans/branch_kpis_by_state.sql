-- branch_kpis_by_state: reference result in DuckDB SQL over the raw bank tables.
WITH b AS (
  SELECT cod_agencia, CASE uf WHEN 'AC' THEN 'Acre' WHEN 'AL' THEN 'Alagoas' WHEN 'AP' THEN 'Amapá' WHEN 'AM' THEN 'Amazonas' WHEN 'BA' THEN 'Bahia' WHEN 'CE' THEN 'Ceará' WHEN 'DF' THEN 'Distrito Federal' WHEN 'ES' THEN 'Espírito Santo' WHEN 'GO' THEN 'Goiás' WHEN 'MA' THEN 'Maranhão' WHEN 'MT' THEN 'Mato Grosso' WHEN 'MS' THEN 'Mato Grosso do Sul' WHEN 'MG' THEN 'Minas Gerais' WHEN 'PA' THEN 'Pará' WHEN 'PB' THEN 'Paraíba' WHEN 'PR' THEN 'Paraná' WHEN 'PE' THEN 'Pernambuco' WHEN 'PI' THEN 'Piauí' WHEN 'RJ' THEN 'Rio de Janeiro' WHEN 'RN' THEN 'Rio Grande do Norte' WHEN 'RS' THEN 'Rio Grande do Sul' WHEN 'RO' THEN 'Rondônia' WHEN 'RR' THEN 'Roraima' WHEN 'SC' THEN 'Santa Catarina' WHEN 'SP' THEN 'São Paulo' WHEN 'SE' THEN 'Sergipe' WHEN 'TO' THEN 'Tocantins' ELSE uf END AS uf FROM agencias WHERE uf IS NOT NULL
), acc AS (
  SELECT b.uf, count(*) AS num_contas, avg(c.saldo_disponivel) AS saldo_medio
  FROM contas c JOIN b ON c.cod_agencia = b.cod_agencia GROUP BY b.uf
), vol AS (
  SELECT b.uf, coalesce(sum(t.valor_transacao), 0.0) AS volume_transacoes
  FROM transacoes t JOIN contas c ON t.num_conta = c.num_conta JOIN b ON c.cod_agencia = b.cod_agencia GROUP BY b.uf
), n AS (SELECT uf, count(*) AS num_agencias FROM b GROUP BY uf)
SELECT n.uf, n.num_agencias, coalesce(acc.num_contas, 0) AS num_contas, acc.saldo_medio, vol.volume_transacoes
FROM n LEFT JOIN acc ON n.uf = acc.uf LEFT JOIN vol ON n.uf = vol.uf
