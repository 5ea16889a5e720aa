-- employee_directory: reference result in DuckDB SQL over the raw bank tables.
WITH l AS (SELECT cod_colaborador, min(cod_agencia) AS cod_agencia FROM colaborador_agencia GROUP BY cod_colaborador),
e AS (
  SELECT cod_colaborador, primeiro_nome || ' ' || ultimo_nome AS nome_completo, CASE coalesce(nullif(regexp_extract(endereco, '/\s*([A-Z]{2})(?:[^\p{L}\p{N}_]|$)', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*\d{5}-?\d{3}$', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*$', 1), '')) WHEN 'AC' THEN 'Acre' WHEN 'AL' THEN 'Alagoas' WHEN 'AP' THEN 'Amapá' WHEN 'AM' THEN 'Amazonas' WHEN 'BA' THEN 'Bahia' WHEN 'CE' THEN 'Ceará' WHEN 'DF' THEN 'Distrito Federal' WHEN 'ES' THEN 'Espírito Santo' WHEN 'GO' THEN 'Goiás' WHEN 'MA' THEN 'Maranhão' WHEN 'MT' THEN 'Mato Grosso' WHEN 'MS' THEN 'Mato Grosso do Sul' WHEN 'MG' THEN 'Minas Gerais' WHEN 'PA' THEN 'Pará' WHEN 'PB' THEN 'Paraíba' WHEN 'PR' THEN 'Paraná' WHEN 'PE' THEN 'Pernambuco' WHEN 'PI' THEN 'Piauí' WHEN 'RJ' THEN 'Rio de Janeiro' WHEN 'RN' THEN 'Rio Grande do Norte' WHEN 'RS' THEN 'Rio Grande do Sul' WHEN 'RO' THEN 'Rondônia' WHEN 'RR' THEN 'Roraima' WHEN 'SC' THEN 'Santa Catarina' WHEN 'SP' THEN 'São Paulo' WHEN 'SE' THEN 'Sergipe' WHEN 'TO' THEN 'Tocantins' ELSE coalesce(nullif(regexp_extract(endereco, '/\s*([A-Z]{2})(?:[^\p{L}\p{N}_]|$)', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*\d{5}-?\d{3}$', 1), ''), nullif(regexp_extract(endereco, '(?:^|[^\p{L}\p{N}_])([A-Z]{2})\s*$', 1), '')) END AS uf,
    CAST(floor(datediff('day', CASE WHEN regexp_full_match(data_nascimento, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_nascimento, '%d/%m/%Y')::DATE END, DATE '2025-01-01') / 365) AS BIGINT) AS idade
  FROM colaboradores
)
SELECT e.cod_colaborador, e.nome_completo, e.uf, e.idade, l.cod_agencia, a.nome AS nome_agencia
FROM e LEFT JOIN l ON e.cod_colaborador = l.cod_colaborador
LEFT JOIN agencias a ON l.cod_agencia = a.cod_agencia
