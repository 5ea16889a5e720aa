-- customer_overview: reference result in DuckDB SQL over the raw bank tables.
WITH p AS (
  SELECT cod_cliente, primeiro_nome || ' ' || ultimo_nome AS nome_completo, CASE coalesce(nullif(regexp_extract(endereco, '/\s*([A-Z]{2})(?:[^\p{L}\p{N}_]|$)', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*\d{5}-?\d{3}$', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*$', 1), '')) WHEN 'AC' THEN 'Acre' WHEN 'AL' THEN 'Alagoas' WHEN 'AP' THEN 'Amapá' WHEN 'AM' THEN 'Amazonas' WHEN 'BA' THEN 'Bahia' WHEN 'CE' THEN 'Ceará' WHEN 'DF' THEN 'Distrito Federal' WHEN 'ES' THEN 'Espírito Santo' WHEN 'GO' THEN 'Goiás' WHEN 'MA' THEN 'Maranhão' WHEN 'MT' THEN 'Mato Grosso' WHEN 'MS' THEN 'Mato Grosso do Sul' WHEN 'MG' THEN 'Minas Gerais' WHEN 'PA' THEN 'Pará' WHEN 'PB' THEN 'Paraíba' WHEN 'PR' THEN 'Paraná' WHEN 'PE' THEN 'Pernambuco' WHEN 'PI' THEN 'Piauí' WHEN 'RJ' THEN 'Rio de Janeiro' WHEN 'RN' THEN 'Rio Grande do Norte' WHEN 'RS' THEN 'Rio Grande do Sul' WHEN 'RO' THEN 'Rondônia' WHEN 'RR' THEN 'Roraima' WHEN 'SC' THEN 'Santa Catarina' WHEN 'SP' THEN 'São Paulo' WHEN 'SE' THEN 'Sergipe' WHEN 'TO' THEN 'Tocantins' ELSE coalesce(nullif(regexp_extract(endereco, '/\s*([A-Z]{2})(?:[^\p{L}\p{N}_]|$)', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*\d{5}-?\d{3}$', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*$', 1), '')) END AS uf,
    CAST(round_even(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(CASE WHEN regexp_full_match(data_inclusao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?') THEN try_cast(regexp_replace(data_inclusao, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END)) / 86400000000.0) / 30, 0) AS BIGINT) AS tempo,
    CAST(floor(datediff('day', CASE WHEN regexp_full_match(data_nascimento, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_nascimento, '%d/%m/%Y')::DATE END, DATE '2025-01-01') / 365) AS BIGINT) AS idade
  FROM (SELECT DISTINCT * FROM clientes)
), acc AS (
  SELECT cod_cliente, count(*) AS n, sum(saldo_disponivel) AS s FROM contas WHERE cod_cliente IS NOT NULL GROUP BY 1
), pr AS (
  SELECT cod_cliente, count(DISTINCT cod_proposta) AS n,
    count(DISTINCT CASE WHEN status_proposta = 'Aprovada' THEN cod_proposta END) AS k
  FROM propostas_credito WHERE cod_cliente IS NOT NULL GROUP BY 1
)
SELECT p.cod_cliente, p.nome_completo, p.uf, coalesce(acc.n, 0) AS num_contas, acc.s AS saldo_total,
  coalesce(pr.n, 0) AS num_propostas, coalesce(pr.k, 0) AS num_aprovadas,
  CASE WHEN pr.n > 0 THEN 100.0 * pr.k / pr.n END AS taxa_aprovacao
FROM p LEFT JOIN acc ON p.cod_cliente = acc.cod_cliente LEFT JOIN pr ON p.cod_cliente = pr.cod_cliente
