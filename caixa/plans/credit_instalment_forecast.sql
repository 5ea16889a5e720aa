-- credit_instalment_forecast: reference result in DuckDB SQL over the raw bank tables.
WITH RECURSIVE p AS (
  SELECT DISTINCT cod_proposta, try_strptime(data_entrada_proposta, '%Y-%m-%d %H:%M:%S') AS entrada,
    taxa_juros_mensal / 100 AS i, valor_proposta AS divida, quantidade_parcelas AS n
  FROM propostas_credito
  WHERE status_proposta = 'Aprovada' AND regexp_full_match(data_entrada_proposta, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND valor_proposta IS NOT NULL AND taxa_juros_mensal IS NOT NULL AND quantidade_parcelas >= 1
),
-- Month by month: interest on the debt, the rest of the instalment repays it.
s AS (
  SELECT date_trunc('month', entrada) AS mes, i, divida, n, 0 AS k, 0.0::DOUBLE AS juros,
    CASE WHEN i = 0 THEN divida / n ELSE divida * i / (1 - (1 + i) ** (-n)) END AS parcela
  FROM p WHERE entrada IS NOT NULL
  UNION ALL
  SELECT mes + INTERVAL 1 MONTH, i, divida * (1 + i) - parcela, n, k + 1, divida * i, parcela FROM s WHERE k < n
)
SELECT strftime(mes, '%Y-%m') AS mes, count(*) AS num_parcelas, sum(parcela) AS valor_parcelas, sum(juros) AS valor_juros
FROM s WHERE k > 0 GROUP BY 1
