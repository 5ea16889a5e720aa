-- customer_dormancy_by_state: reference result in DuckDB SQL over the raw bank tables.
WITH a AS (
  SELECT DISTINCT num_conta FROM (SELECT *, CASE WHEN regexp_full_match(data_transacao, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?')
         THEN try_cast(CASE WHEN regexp_matches(data_transacao, '^\d{4}-\d{2}-\d{2}[Z+-]')
                              THEN substr(data_transacao, 1, 10) || ' 00:00:00' || replace(substr(data_transacao, 11), 'Z', '+00:00')
                            WHEN regexp_matches(data_transacao, '(Z|[+-]\d{2}:\d{2})$') THEN data_transacao
                            WHEN length(data_transacao) = 10 THEN data_transacao || ' 00:00:00+00:00'
                            ELSE data_transacao || '+00:00' END AS TIMESTAMPTZ) END AS ts_utc FROM transacoes)
  WHERE ts_utc >= TIMESTAMPTZ '2024-07-01 00:00:00+00:00' AND ts_utc < TIMESTAMPTZ '2025-01-01 00:00:00+00:00'
),
e AS (
  SELECT DISTINCT num_conta FROM contas_encerradas
  WHERE regexp_full_match(data_encerramento, '\d{4}-\d{2}-\d{2}') AND try_cast(data_encerramento AS DATE) <= DATE '2025-01-01'
),
h AS (
  SELECT cod_cliente, bool_or(num_conta IN (SELECT num_conta FROM a WHERE num_conta IS NOT NULL)) AS ativo
  FROM contas GROUP BY cod_cliente HAVING bool_or(num_conta NOT IN (SELECT num_conta FROM e WHERE num_conta IS NOT NULL))
),
c AS (SELECT DISTINCT cod_cliente, CASE coalesce(nullif(regexp_extract(endereco, '/\s*([A-Z]{2})(?:[^\p{L}\p{N}_]|$)', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*\d{5}-?\d{3}$', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*$', 1), '')) WHEN 'AC' THEN 'Acre' WHEN 'AL' THEN 'Alagoas' WHEN 'AP' THEN 'Amapá' WHEN 'AM' THEN 'Amazonas' WHEN 'BA' THEN 'Bahia' WHEN 'CE' THEN 'Ceará' WHEN 'DF' THEN 'Distrito Federal' WHEN 'ES' THEN 'Espírito Santo' WHEN 'GO' THEN 'Goiás' WHEN 'MA' THEN 'Maranhão' WHEN 'MT' THEN 'Mato Grosso' WHEN 'MS' THEN 'Mato Grosso do Sul' WHEN 'MG' THEN 'Minas Gerais' WHEN 'PA' THEN 'Pará' WHEN 'PB' THEN 'Paraíba' WHEN 'PR' THEN 'Paraná' WHEN 'PE' THEN 'Pernambuco' WHEN 'PI' THEN 'Piauí' WHEN 'RJ' THEN 'Rio de Janeiro' WHEN 'RN' THEN 'Rio Grande do Norte' WHEN 'RS' THEN 'Rio Grande do Sul' WHEN 'RO' THEN 'Rondônia' WHEN 'RR' THEN 'Roraima' WHEN 'SC' THEN 'Santa Catarina' WHEN 'SP' THEN 'São Paulo' WHEN 'SE' THEN 'Sergipe' WHEN 'TO' THEN 'Tocantins' ELSE coalesce(nullif(regexp_extract(endereco, '/\s*([A-Z]{2})(?:[^\p{L}\p{N}_]|$)', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*\d{5}-?\d{3}$', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*$', 1), '')) END AS uf FROM clientes)
SELECT uf, count(*) AS num_clientes, count(*) FILTER (NOT ativo) AS num_dormentes,
  100.0 * count(*) FILTER (NOT ativo) / count(*) AS taxa_dormencia
FROM c JOIN h USING (cod_cliente) WHERE uf IS NOT NULL GROUP BY uf
