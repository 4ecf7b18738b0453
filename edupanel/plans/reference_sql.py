"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant is a complete query over the landed tables registered as views under their own
names. They restate the rules of the jobs in plain SQL, independently of the Spark plans.
"""

FOLD = "trim(upper(strip_accents({x})), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _fold(x: str) -> str:
    return FOLD.format(x=x)


_CURATED_CTE = f"""
region AS (
    SELECT {_fold('name')} AS k, name AS display FROM municipalities WHERE in_region
),
raw AS (SELECT DISTINCT * FROM exam_records),
sel AS (
    SELECT *,
           coalesce(nu_ano, TRY_CAST(NULLIF(regexp_extract(source_file, '(20[0-9][0-9])', 1), '') AS INTEGER)) AS ano,
           lower(regexp_extract(source_file, '[.]([A-Za-z0-9]+)$', 1)) = 'csv' AS is_csv
    FROM raw
    WHERE upper(regexp_extract(source_file, '([^/]*)$', 1)) LIKE '%MICRODADOS%'
      AND upper(regexp_extract(source_file, '([^/]*)$', 1)) NOT LIKE '%ITENS%'
),
yr AS (SELECT ano, bool_or(is_csv) AS has_csv FROM sel GROUP BY ano),
sel2 AS (
    SELECT s.* FROM sel s JOIN yr USING (ano)
    WHERE s.ano BETWEEN 2013 AND 2022 AND (s.is_csv OR NOT yr.has_csv)
),
flag AS (SELECT ano, bool_or(in_treineiro IS NOT NULL) AS has_flag FROM sel2 GROUP BY ano),
curated AS (
    SELECT s.*, (nu_nota_cn + nu_nota_ch + nu_nota_lc + nu_nota_mt) / 4.0 AS nota_media_obj
    FROM sel2 s JOIN flag USING (ano)
    WHERE coalesce(CASE WHEN flag.has_flag THEN s.in_treineiro = 0 ELSE s.tp_st_conclusao <> 3 END, false)
      AND coalesce(tp_presenca_cn = 1 AND tp_presenca_ch = 1 AND tp_presenca_lc = 1 AND tp_presenca_mt = 1, false)
      AND ({_fold('no_municipio_residencia')} IN (SELECT k FROM region)
           OR {_fold('no_municipio_prova')} IN (SELECT k FROM region)
           OR {_fold('no_municipio_esc')} IN (SELECT k FROM region))
    QUALIFY row_number() OVER (PARTITION BY nu_inscricao, s.ano ORDER BY source_file) = 1
),
cohort AS (
    SELECT c.*, r.display AS municipio,
           CASE coalesce(tp_dependencia_adm_esc, CASE WHEN tp_escola = 3 THEN 4 END)
                WHEN 1 THEN 'Federal' WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal' WHEN 4 THEN 'Privada'
                ELSE 'Não informado' END AS rede
    FROM curated c JOIN region r ON {_fold('c.no_municipio_esc')} = r.k
    WHERE coalesce(in_treineiro <> 1, true) AND c.ano BETWEEN 2013 AND 2022
)
"""

ANALYSIS_COHORT_SQL = f"""
WITH {_CURATED_CTE}
SELECT nu_inscricao, CAST(ano AS INTEGER) AS ano, municipio, rede,
       CASE WHEN rede = 'Privada' THEN 'Privada' ELSE 'Pública' END AS setor, nota_media_obj
FROM cohort
"""

SCORE_STATISTICS_BY_MUNICIPALITY_SQL = f"""
WITH {_CURATED_CTE}
SELECT municipio, count(nota_media_obj) AS participantes, avg(nota_media_obj) AS media,
       median(nota_media_obj) AS mediana, stddev_samp(nota_media_obj) AS desvio_padrao,
       avg(nu_nota_redacao) AS media_redacao
FROM cohort GROUP BY municipio ORDER BY media DESC, municipio
"""

YEARLY_SCORE_CI_SQL = f"""
WITH {_CURATED_CTE}, s AS (
    SELECT CAST(ano AS INTEGER) AS ano, count(nota_media_obj) AS n, avg(nota_media_obj) AS media,
           stddev_samp(nota_media_obj) / sqrt(count(nota_media_obj)) AS erro_padrao
    FROM cohort GROUP BY ano
)
SELECT ano, n, media, erro_padrao, media - 1.96 * erro_padrao AS lim_inf, media + 1.96 * erro_padrao AS lim_sup FROM s
"""

SCORE_BOX_STATS_SQL = f"""
WITH {_CURATED_CTE}, v AS (SELECT CAST(ano AS INTEGER) AS ano, rede, nota_media_obj AS x FROM cohort WHERE nota_media_obj IS NOT NULL),
q AS (
    SELECT ano, rede, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY ano, rede
),
w AS (
    SELECT q.ano, q.rede, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS bigode_inf,
           max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS bigode_sup
    FROM v JOIN q USING (ano, rede) GROUP BY q.ano, q.rede
)
SELECT q.ano, q.rede, q.n, q1, mediana, q3, bigode_inf, bigode_sup,
       count(*) FILTER (WHERE x < bigode_inf OR x > bigode_sup) AS outliers
FROM q JOIN w USING (ano, rede) JOIN v USING (ano, rede)
GROUP BY q.ano, q.rede, q.n, q1, mediana, q3, bigode_inf, bigode_sup
"""

CURATE_ADMISSIONS_SQL = f"""
WITH region AS (SELECT {_fold('name')} AS k, name AS display FROM municipalities WHERE in_region),
apps AS (
    SELECT DISTINCT ON (application_id) *,
           TRY_CAST(NULLIF(regexp_extract(source_file, '(20[0-9][0-9])', 1), '') AS INTEGER) AS ano_arquivo,
           coalesce(municipio_candidato, no_municipio_candidato) AS muni,
           coalesce(aprovado, st_aprovado) AS apr, coalesce(matricula, st_matricula) AS mat
    FROM admission_records
),
kept AS (
    SELECT r.display AS municipio_candidato, ano_arquivo AS ano,
           CASE WHEN {_fold('apr')} IN ('S', 'SIM', 'TRUE', '1') THEN 1 ELSE 0 END AS is_aprovado,
           CASE WHEN {_fold('mat')} IN ('EFETIVADA', 'SIM', 'S', 'TRUE', '1') THEN 1 ELSE 0 END AS is_matriculado
    FROM apps JOIN region r ON {_fold('muni')} = r.k
    WHERE ano_arquivo IS NOT NULL
)
SELECT municipio_candidato, ano, count(*) AS total_candidatos, sum(is_aprovado) AS total_aprovados,
       sum(is_matriculado) AS total_matriculados, sum(is_aprovado) / count(*) AS taxa_aprovacao
FROM kept GROUP BY municipio_candidato, ano
"""

PRICE_INDEX_LEVELS_SQL = """
WITH m AS (
    SELECT TRY_CAST(strptime(data, '%d/%m/%Y') AS DATE) AS mes_ref, TRY_CAST(trim(valor) AS DOUBLE) AS pct
    FROM inflation_monthly
)
SELECT mes_ref, CAST(year(mes_ref) AS INTEGER) AS ano, CAST(month(mes_ref) AS INTEGER) AS mes, pct,
       exp(sum(ln(1 + pct / 100)) OVER (ORDER BY mes_ref ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS nivel
FROM m WHERE mes_ref IS NOT NULL AND pct IS NOT NULL
"""

DEFLATOR_FACTORS_SQL = f"""
WITH l AS ({PRICE_INDEX_LEVELS_SQL}),
u AS (SELECT * FROM l WHERE mes_ref <= DATE '2024-12-01')
SELECT ano, (SELECT max(nivel) FROM u WHERE ano = 2024 AND mes = 12) / avg(nivel) AS fator FROM u GROUP BY ano
"""

FOLD_MUNICIPALITY_NAMES_SQL = f"""
WITH raw AS (
    SELECT no_municipio_residencia AS raw FROM exam_records UNION SELECT no_municipio_esc FROM exam_records
    UNION SELECT no_municipio_prova FROM exam_records UNION SELECT municipio_candidato FROM admission_records
    UNION SELECT no_municipio_candidato FROM admission_records
),
g AS (SELECT {_fold('name')} AS chave, name, in_region FROM municipalities)
SELECT raw, {_fold('raw')} AS chave, coalesce(g.name, {_fold('raw')}) AS nome, coalesce(g.in_region, false) AS na_regiao
FROM raw LEFT JOIN g ON {_fold('raw')} = g.chave WHERE raw IS NOT NULL
"""

SELECT_EXAM_FILES_SQL = """
WITH f AS (
    SELECT source_file, count(*) AS linhas, count(DISTINCT nu_inscricao) AS linhas_unicas,
           TRY_CAST(NULLIF(regexp_extract(source_file, '(?i)microdados_exame_([0-9]{4})', 1), '') AS INTEGER) AS ano,
           upper(regexp_extract(source_file, '([^/]*)$', 1)) AS base,
           lower(regexp_extract(source_file, '[.]([A-Za-z0-9]+)$', 1)) AS ext
    FROM exam_records GROUP BY source_file
),
c AS (SELECT *, base LIKE '%MICRODADOS%' AND base NOT LIKE '%ITENS%' AS cand FROM f),
y AS (SELECT DISTINCT ano FROM c WHERE cand AND ext = 'csv')
SELECT source_file, ano,
       cand AND (ext = 'csv' OR (ext = 'txt' AND ano NOT IN (SELECT ano FROM y WHERE ano IS NOT NULL))) AS selecionado,
       CASE WHEN cand AND (ext = 'csv' OR (ext = 'txt' AND ano NOT IN (SELECT ano FROM y WHERE ano IS NOT NULL))) THEN NULL
            WHEN NOT cand THEN 'nome fora do padrão'
            WHEN ext = 'txt' THEN 'txt com csv no ano' ELSE 'nome fora do padrão' END AS motivo,
       linhas, linhas_unicas
FROM c
"""
