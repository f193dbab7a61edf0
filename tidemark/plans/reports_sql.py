"""Profiles, basic and compact rejections and reports stated as DuckDB SQL,
over views named ``clientes`` and ``enderecos``. Each statement says what
the Spark report of the same name returns; the report statements build on
the validation statements of ``validation_sql``."""

from tidemark.plans import validation_sql as v

_WS_CTE = f"ws AS (SELECT {v._WS} AS w)"


def _s(x: str) -> str:
    return f"trim({x}, (SELECT w FROM ws))"


_DATE = v._DATE
def _date_ok(x: str) -> str:
    """The whole text ``x`` is a calendar date of a four-digit year above 0."""
    return f"(regexp_full_match({x}, '{_DATE}') AND substr({x}, 1, 4) <> '0000' AND try_cast({x} AS DATE) IS NOT NULL)"

CEP_VALUES_PROFILE = f"""
WITH {_WS_CTE}, t AS (SELECT cep, count(*) AS linhas FROM enderecos GROUP BY cep)
SELECT cep,
  CASE WHEN regexp_full_match({_s('cep')}, '[0-9]{{5}}-?[0-9]{{3}}')
       THEN substr({_s('cep')}, 1, 5) || '-' || substr({_s('cep')}, -3) END AS cep_normalizado,
  coalesce(regexp_full_match({_s('cep')}, '[0-9]{{5}}-?[0-9]{{3}}'), false) AS valido_padrao,
  coalesce(regexp_full_match(cep, '[0-9]{{5}}-[0-9]{{3}}'), false) AS valido_basico,
  linhas
FROM t
"""

STATUS_VALUES_PROFILE = f"""
WITH {_WS_CTE}, t AS (SELECT status, count(*) AS linhas FROM clientes GROUP BY status)
SELECT status, lower({_s('status')}) AS status_normalizado,
  coalesce(lower({_s('status')}) IN ('ativo', 'inativo', 'suspenso'), false) AS valido_padrao,
  coalesce(status IN ('ativo', 'inativo', 'suspenso'), false) AS valido_basico,
  linhas
FROM t
"""

UF_VALUES_PROFILE = f"""
WITH {_WS_CTE}, t AS (SELECT estado, count(*) AS linhas FROM enderecos GROUP BY estado)
SELECT estado, upper({_s('estado')}) AS uf,
  coalesce(regexp_full_match(upper({_s('estado')}), '[A-Z]{{2}}'), false) AS valido, linhas
FROM t
"""

BIRTH_DATE_VALUES_PROFILE = f"""
WITH t AS (SELECT data_nascimento, count(*) AS linhas FROM clientes GROUP BY data_nascimento)
SELECT data_nascimento,
  CASE WHEN {_date_ok('substr(data_nascimento, 1, 10)')} THEN CAST(substr(data_nascimento, 1, 10) AS DATE) END
    AS data_padrao,
  coalesce({_date_ok('data_nascimento')}, false) AS valido_basico,
  linhas
FROM t
"""

EVENT_TIME_VALUES_PROFILE = f"""
WITH {_WS_CTE},
t AS (SELECT data_evento, count(*) AS linhas FROM (
        SELECT data_evento FROM clientes UNION ALL SELECT data_evento FROM enderecos) GROUP BY data_evento),
s AS (SELECT *, regexp_replace({_s('data_evento')}, '{v._WS_CLASS}+', ' ', 'g') AS e FROM t)
SELECT data_evento,
  CASE WHEN regexp_full_match(e, '{_DATE} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') AND substr(e, 1, 4) <> '0000'
        AND try_cast(split_part(e, ' ', 1) AS DATE) IS NOT NULL
        AND try_cast(split_part(split_part(e, ' ', 2), ':', 1) AS INTEGER) < 24
        AND try_cast(split_part(split_part(e, ' ', 2), ':', 2) AS INTEGER) < 60
        AND try_cast(split_part(split_part(e, ' ', 2), ':', 3) AS INTEGER) < 60
       THEN CAST(strptime(e, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS data_evento_ts,
  linhas
FROM s
"""

KEY_VALUES_PROFILE = f"""
WITH {_WS_CTE},
t AS (SELECT id_cliente, sum(c) AS linhas_clientes, sum(e) AS linhas_enderecos FROM (
        SELECT id_cliente, 1 AS c, 0 AS e FROM clientes UNION ALL SELECT id_cliente, 0, 1 FROM enderecos)
      GROUP BY id_cliente)
SELECT id_cliente,
  CASE WHEN regexp_full_match({_s('id_cliente')}, '[+-]?[0-9]+') THEN try_cast({_s('id_cliente')} AS BIGINT) END
    AS id_cliente_int,
  CAST(linhas_clientes AS BIGINT) AS linhas_clientes, CAST(linhas_enderecos AS BIGINT) AS linhas_enderecos
FROM t
"""

EMAIL_VALUES_PROFILE = f"""
WITH {_WS_CTE}, t AS (SELECT email, count(*) AS linhas FROM clientes GROUP BY email)
SELECT email,
  coalesce(regexp_full_match({_s('email')}, '[^@]+@[^@]+\\.[^@]+'), false) AS valido_padrao,
  coalesce(contains(email, '@') AND contains(reverse(split_part(reverse(email), '@', 1)), '.'), false) AS valido_basico,
  linhas
FROM t
"""

CPF_VALUES_PROFILE = """
WITH t AS (SELECT cpf, count(*) AS linhas FROM clientes GROUP BY cpf)
SELECT cpf, coalesce(regexp_full_match(cpf, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}'), false) AS valido, linhas
FROM t
"""

CLIENTES_REJECTIONS_BASIC = f"""
WITH src AS (SELECT DISTINCT * FROM clientes)
SELECT arquivo, linha_arquivo - 1 AS linha, 'clientes' AS entidade, campo, valor, motivo, data_processamento FROM (
  SELECT *, 'cpf' AS campo, cpf AS valor, 'CPF inválido' AS motivo FROM src
    WHERE NOT coalesce(regexp_full_match(cpf, '[0-9]{{3}}\\.[0-9]{{3}}\\.[0-9]{{3}}-[0-9]{{2}}'), false)
  UNION ALL SELECT *, 'email', email, 'E-mail inválido' FROM src
    WHERE NOT coalesce(contains(email, '@') AND contains(reverse(split_part(reverse(email), '@', 1)), '.'), false)
  UNION ALL SELECT *, 'status', status, 'Status inválido' FROM src
    WHERE NOT coalesce(status IN ('ativo', 'inativo', 'suspenso'), false)
  UNION ALL SELECT *, 'data_nascimento', data_nascimento, 'Data nascimento inválida' FROM src
    WHERE NOT coalesce({_date_ok('data_nascimento')}, false)
)
"""

ENDERECOS_REJECTIONS_BASIC = """
SELECT arquivo, linha_arquivo - 1 AS linha, 'enderecos' AS entidade, 'cep' AS campo, cep AS valor,
       'CEP inválido' AS motivo, data_processamento
FROM (SELECT DISTINCT * FROM enderecos)
WHERE NOT coalesce(regexp_full_match(cep, '[0-9]{5}-[0-9]{3}'), false)
"""

ENDERECOS_REJECTIONS_COMPACT = f"""
WITH {_WS_CTE},
parents AS (SELECT DISTINCT id_cliente FROM clientes WHERE id_cliente IS NOT NULL),
src AS (SELECT DISTINCT * FROM enderecos),
r AS (
  SELECT arquivo, linha_arquivo, id_endereco, list_filter([
    CASE WHEN coalesce({_s('id_endereco')} = '', true) OR coalesce({_s('id_cliente')} = '', true)
           OR coalesce({_s('cep')} = '', true) OR coalesce({_s('logradouro')} = '', true)
           OR coalesce({_s('bairro')} = '', true) OR coalesce({_s('cidade')} = '', true)
           OR coalesce({_s('estado')} = '', true) THEN 'Campos obrigatórios faltando' END,
    CASE WHEN NOT coalesce(regexp_full_match(cep, '[0-9]{{5}}-[0-9]{{3}}'), false) THEN 'CEP inválido' END,
    CASE WHEN id_cliente IS NULL OR id_cliente NOT IN (SELECT id_cliente FROM parents)
         THEN 'id_cliente não encontrado em clientes' END
  ], lambda x: x IS NOT NULL) AS erros
  FROM src
)
SELECT * FROM r WHERE len(erros) > 0
"""

_RECORDS = f"(({v.CLIENTES_REJECTIONS_STANDARD}) UNION ALL ({v.ENDERECOS_REJECTIONS_STANDARD}))"

REJECTIONS_BY_REASON_DAILY = f"""
SELECT data_processamento, entidade, campo, motivo, count(*) AS registros,
       count(DISTINCT (arquivo, linha)) AS linhas
FROM {_RECORDS} r GROUP BY data_processamento, entidade, campo, motivo
"""

REJECTION_RATE_BY_FILE = f"""
WITH rej AS (SELECT DISTINCT entidade, arquivo, linha FROM {_RECORDS} r),
rows AS (
  SELECT DISTINCT 'clientes' AS entidade, arquivo, linha_arquivo, data_processamento FROM clientes
  UNION ALL SELECT DISTINCT 'enderecos', arquivo, linha_arquivo, data_processamento FROM enderecos
)
SELECT r.entidade, r.arquivo, r.data_processamento, count(*) AS linhas, count(j.linha) AS rejeitadas,
       count(j.linha) / count(*) AS taxa
FROM rows r LEFT JOIN rej j ON j.entidade = r.entidade AND j.arquivo = r.arquivo AND j.linha = r.linha_arquivo
GROUP BY r.entidade, r.arquivo, r.data_processamento
"""

DUPLICATE_DELIVERY_REPORT = """
WITH c AS (
  SELECT data_processamento, count(*) AS linhas FROM clientes GROUP BY 1),
c_d AS (SELECT DISTINCT * FROM clientes),
c_g AS (SELECT data_processamento, count(*) AS n FROM c_d
        GROUP BY arquivo, id_cliente, nome, email, cpf, data_nascimento, status, data_evento, canal, data_processamento),
e AS (SELECT data_processamento, count(*) AS linhas FROM enderecos GROUP BY 1),
e_d AS (SELECT DISTINCT * FROM enderecos),
e_g AS (SELECT data_processamento, count(*) AS n FROM e_d
        GROUP BY arquivo, id_endereco, id_cliente, cep, logradouro, numero, bairro, cidade, estado, data_evento,
                 complemento, data_processamento)
SELECT 'clientes' AS entidade, c.data_processamento, c.linhas,
       CAST(sum(n) AS BIGINT) AS distintas, CAST(sum(n - 1) AS BIGINT) AS reenviadas
FROM c JOIN c_g USING (data_processamento) GROUP BY 1, 2, 3
UNION ALL
SELECT 'enderecos', e.data_processamento, e.linhas, CAST(sum(n) AS BIGINT), CAST(sum(n - 1) AS BIGINT)
FROM e JOIN e_g USING (data_processamento) GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_BY_EVENTS = f"""
SELECT CAST(row_number() OVER (ORDER BY eventos DESC, id_cliente) AS INTEGER) AS posicao, id_cliente, eventos
FROM (SELECT id_cliente, count(*) AS eventos FROM ({v.CLIENTES_VALID_STANDARD}) GROUP BY id_cliente
      ORDER BY eventos DESC, id_cliente LIMIT 10)
"""

ACTIVE_CUSTOMERS_CURRENT = f"""
SELECT id_cliente, nome, email, cpf, data_nascimento, data_evento, data_processamento
FROM ({v.STAGE_CLIENTES}) WHERE status = 'ativo'
"""

SHARED_CPF_CUSTOMERS = f"""
SELECT cpf, count(*) AS clientes, list_sort(list(id_cliente)) AS ids
FROM ({v.STAGE_CLIENTES}) WHERE cpf IS NOT NULL GROUP BY cpf HAVING count(*) >= 2
"""

SHARED_EMAIL_CUSTOMERS = f"""
WITH {_WS_CTE}
SELECT lower({_s('email')}) AS email_chave, count(*) AS clientes, list_sort(list(id_cliente)) AS ids
FROM ({v.STAGE_CLIENTES}) WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

EMAIL_DOMAIN_COUNTS = f"""
WITH {_WS_CTE}
SELECT split_part(lower({_s('email')}), '@', -1) AS dominio, count(*) AS clientes,
       count(*) FILTER (WHERE status = 'ativo') AS ativos
FROM ({v.STAGE_CLIENTES}) GROUP BY 1
"""

MART_AGE_COMPLETED_YEARS = f"""
SELECT id_cliente, data_nascimento, CAST(2026 - year(data_nascimento) AS INTEGER) AS idade,
       CAST(date_sub('year', data_nascimento, DATE '2026-04-01') AS INTEGER) AS idade_completa
FROM ({v.STAGE_CLIENTES}) WHERE status = 'ativo'
"""

CUSTOMERS_WITHOUT_ADDRESS = f"""
SELECT id_cliente, nome, email, data_evento FROM ({v.MART}) WHERE id_endereco IS NULL
"""

ACTIVE_CUSTOMERS_BY_STATE = f"""
SELECT estado, count(DISTINCT id_cliente) AS clientes, count(id_endereco) AS enderecos
FROM ({v.MART}) GROUP BY estado
"""

AGE_BANDS_BY_STATE = f"""
SELECT estado, CASE WHEN idade < 18 THEN '0-17' WHEN idade < 30 THEN '18-29' WHEN idade < 45 THEN '30-44'
                    WHEN idade < 60 THEN '45-59' ELSE '60+' END AS faixa,
       count(DISTINCT id_cliente) AS clientes
FROM ({v.MART}) GROUP BY 1, 2
"""

RAW_VERSIONS_JOIN_COUNT = f"""
WITH c AS ({v.CLIENTES_VALID_STANDARD}), e AS ({v.ENDERECOS_VALID_STANDARD})
SELECT count(*) AS linhas FROM c LEFT JOIN e ON e.id_cliente = c.id_cliente
"""

RAW_VERSIONS_JOIN_PREVIEW = f"""
WITH c AS ({v.CLIENTES_VALID_STANDARD}), e AS ({v.ENDERECOS_VALID_STANDARD})
SELECT c.id_cliente, c.arquivo, c.linha_arquivo, c.status, c.data_evento, e.id_endereco,
       e.arquivo AS arquivo_endereco, e.linha_arquivo AS linha_arquivo_endereco, e.cep, e.estado,
       e.data_evento AS data_evento_endereco
FROM c LEFT JOIN e ON e.id_cliente = c.id_cliente
ORDER BY c.id_cliente NULLS LAST, c.arquivo NULLS LAST, c.linha_arquivo NULLS LAST,
         e.arquivo NULLS LAST, e.linha_arquivo NULLS LAST
LIMIT 20
"""

CLIENTES_AS_OF_DAY = f"""
SELECT id_cliente, arquivo, linha_arquivo, nome, email, cpf, data_nascimento, status, data_evento, data_processamento
FROM (SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY data_evento DESC, data_processamento DESC,
                                   arquivo DESC, linha_arquivo DESC) AS rn
      FROM ({v.CLIENTES_VALID_STANDARD}) WHERE data_processamento <= DATE '2026-02-15')
WHERE rn = 1
"""

ORPHAN_ADDRESSES = f"""
WITH {_WS_CTE}, k AS ({v.VALID_CUSTOMER_KEYS}),
a AS (SELECT DISTINCT arquivo, linha_arquivo, id_cliente, data_processamento FROM enderecos),
t AS (SELECT *, CASE WHEN regexp_full_match({_s('id_cliente')}, '[+-]?[0-9]+')
                     THEN try_cast({_s('id_cliente')} AS BIGINT) END AS id_cliente_int FROM a)
SELECT arquivo, linha_arquivo, id_cliente, id_cliente_int, data_processamento FROM t
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.data_processamento = t.data_processamento AND k.id_cliente = t.id_cliente_int)
"""

ADDRESSES_WITH_KNOWN_OWNER = f"""
WITH {_WS_CTE}, k AS ({v.VALID_CUSTOMER_KEYS}),
a AS (SELECT DISTINCT arquivo, linha_arquivo, id_cliente, data_processamento FROM enderecos),
t AS (SELECT *, CASE WHEN regexp_full_match({_s('id_cliente')}, '[+-]?[0-9]+')
                     THEN try_cast({_s('id_cliente')} AS BIGINT) END AS id_cliente_int FROM a)
SELECT arquivo, linha_arquivo, id_cliente_int AS id_cliente, data_processamento FROM t
WHERE EXISTS (SELECT 1 FROM k WHERE k.data_processamento = t.data_processamento AND k.id_cliente = t.id_cliente_int)
"""

ENDERECOS_OWNER_CHECK_CUMULATIVE = f"""
WITH {_WS_CTE}, k AS ({v.VALID_CUSTOMER_KEYS}),
a AS (SELECT DISTINCT arquivo, linha_arquivo, id_cliente, data_processamento FROM enderecos),
t AS (SELECT *, CASE WHEN regexp_full_match({_s('id_cliente')}, '[+-]?[0-9]+')
                     THEN try_cast({_s('id_cliente')} AS BIGINT) END AS id_cliente_int FROM a)
SELECT arquivo, linha_arquivo, id_cliente, data_processamento FROM t
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.data_processamento <= t.data_processamento AND k.id_cliente = t.id_cliente_int)
"""

STATUS_TRANSITION_COUNTS = f"""
WITH c AS (SELECT id_cliente, status, lag(status) OVER (PARTITION BY id_cliente ORDER BY data_evento,
             data_processamento, arquivo, linha_arquivo) AS de FROM ({v.CLIENTES_VALID_STANDARD}))
SELECT de, status AS para, count(*) AS transicoes, count(DISTINCT id_cliente) AS clientes
FROM c WHERE de IS NOT NULL AND de <> status GROUP BY 1, 2
"""

LATE_EVENT_COUNTS = f"""
WITH c AS ({v.CLIENTES_VALID_STANDARD}), e AS ({v.ENDERECOS_VALID_STANDARD}),
rows AS (SELECT 'clientes' AS entidade, id_cliente AS k, data_processamento, data_evento FROM c
         UNION ALL SELECT 'enderecos', id_endereco, data_processamento, data_evento FROM e),
judged AS (
  SELECT r.entidade, r.data_processamento, r.data_evento,
         (SELECT max(p.data_evento) FROM rows p WHERE p.entidade = r.entidade AND p.k = r.k
            AND p.data_processamento < r.data_processamento) AS antes
  FROM rows r)
SELECT entidade, data_processamento, count(*) AS eventos, count(*) FILTER (WHERE antes > data_evento) AS atrasados,
       CAST(max(CASE WHEN antes > data_evento THEN floor(epoch(antes - data_evento) / 3600) END) AS BIGINT)
         AS max_atraso_horas
FROM judged GROUP BY 1, 2
"""

REJECTION_RATE_ANOMALIES = f"""
WITH rej AS (SELECT DISTINCT entidade, arquivo, linha, data_processamento FROM {_RECORDS} r),
rows AS (
  SELECT DISTINCT 'clientes' AS entidade, arquivo, linha_arquivo, data_processamento FROM clientes
  UNION ALL SELECT DISTINCT 'enderecos', arquivo, linha_arquivo, data_processamento FROM enderecos),
rates AS (
  SELECT r.entidade, r.data_processamento, count(j.linha) / count(*) AS taxa
  FROM rows r LEFT JOIN rej j ON j.entidade = r.entidade AND j.arquivo = r.arquivo AND j.linha = r.linha_arquivo
  GROUP BY 1, 2),
w AS (
  SELECT *, count(taxa) OVER x AS n, avg(taxa) OVER x AS media, stddev_pop(taxa) OVER x AS desvio
  FROM rates WINDOW x AS (PARTITION BY entidade ORDER BY data_processamento
                          RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT entidade, data_processamento, taxa, media, desvio,
       taxa > media + 3 * desvio AND taxa > media + 0.01 AS anomalo
FROM w WHERE n >= 7
"""

_STATE_MART_COLUMNS = (
    "id_cliente, id_endereco, nome, email, cpf, data_nascimento, status, cep, logradouro, numero, bairro, cidade, "
    "estado, idade"
)

# The state-partitioned mart, the full refresh and the incremental mart all
# hold the mart's rows in these columns.
STATE_MART = f"SELECT {_STATE_MART_COLUMNS} FROM ({v.MART})"

RAW_PARTITION_PUBLISH = f"""
SELECT * FROM ({v.CLIENTES_VALID_STANDARD}) WHERE data_processamento = DATE '2026-02-15'
"""

RAW_INGESTION_DAILY = f"""
WITH c AS ({v.CLIENTES_VALID_STANDARD}), e AS ({v.ENDERECOS_VALID_STANDARD}),
cr AS ({v.CLIENTES_REJECTIONS_STANDARD}), er AS ({v.ENDERECOS_REJECTIONS_STANDARD}),
days AS (SELECT data_processamento FROM clientes UNION SELECT data_processamento FROM enderecos)
SELECT d.data_processamento,
  (SELECT count(*) FROM c WHERE c.data_processamento = d.data_processamento) AS clientes_rows,
  (SELECT count(*) FROM e WHERE e.data_processamento = d.data_processamento) AS enderecos_rows,
  (SELECT count(*) FROM cr WHERE cr.data_processamento = d.data_processamento) AS clientes_errors,
  (SELECT count(*) FROM er WHERE er.data_processamento = d.data_processamento) AS enderecos_errors
FROM days d
"""

STREAMING_REJECTION_COUNTS = f"""
SELECT data_processamento, entidade, motivo, count(*) AS registros FROM {_RECORDS} r GROUP BY 1, 2, 3
"""

STAGE_CHANGES_BETWEEN_DAYS = f"""
WITH valid AS ({v.CLIENTES_VALID_STANDARD}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY data_evento DESC, data_processamento DESC,
                               arquivo DESC, linha_arquivo DESC) AS rn
  FROM valid WHERE data_processamento <= DATE '2026-03-15'),
ranked_old AS (
  SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY data_evento DESC, data_processamento DESC,
                               arquivo DESC, linha_arquivo DESC) AS rn
  FROM valid WHERE data_processamento <= DATE '2026-02-15'),
d2 AS (SELECT * FROM ranked WHERE rn = 1), d1 AS (SELECT * FROM ranked_old WHERE rn = 1)
SELECT d2.id_cliente,
  CASE WHEN d1.id_cliente IS NULL THEN 'novo' ELSE 'alterado' END AS tipo,
  d2.nome, d2.email, d2.cpf, d2.data_nascimento, d2.status, d2.data_evento
FROM d2 LEFT JOIN d1 ON d1.id_cliente = d2.id_cliente
WHERE d1.id_cliente IS NULL
   OR d2.nome IS DISTINCT FROM d1.nome OR d2.email IS DISTINCT FROM d1.email OR d2.cpf IS DISTINCT FROM d1.cpf
   OR d2.data_nascimento IS DISTINCT FROM d1.data_nascimento OR d2.status IS DISTINCT FROM d1.status
   OR d2.data_evento IS DISTINCT FROM d1.data_evento
"""


def _scd2(valid_sql: str, key: str, tracked: list[str]) -> str:
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in tracked)
    cols = ", ".join(tracked)
    return f"""
WITH valid AS ({valid_sql}),
marked AS (
  SELECT {key}, {cols}, data_evento, data_processamento, arquivo, linha_arquivo,
         row_number() OVER w = 1 OR NOT ({same}) AS keep
  FROM valid
  WINDOW w AS (PARTITION BY {key} ORDER BY data_evento, data_processamento, arquivo, linha_arquivo)),
kept AS (SELECT * FROM marked WHERE keep)
SELECT {key},
  CAST(row_number() OVER k AS INTEGER) AS versao, {cols},
  data_evento AS valido_de, lead(data_evento) OVER k AS valido_ate, lead(data_evento) OVER k IS NULL AS atual
FROM kept
WINDOW k AS (PARTITION BY {key} ORDER BY data_evento, data_processamento, arquivo, linha_arquivo)
"""


CLIENTES_HISTORY_SCD2 = _scd2(
    v.CLIENTES_VALID_STANDARD, "id_cliente", ["nome", "email", "cpf", "data_nascimento", "status"]
)

ENDERECOS_HISTORY_SCD2 = _scd2(
    v.ENDERECOS_VALID_STANDARD, "id_endereco", ["id_cliente", "cep", "logradouro", "numero", "bairro", "cidade", "estado"]
)

ADDRESS_OWNER_CHANGES = f"""
WITH valid AS ({v.ENDERECOS_VALID_STANDARD}),
o AS (
  SELECT id_endereco, id_cliente,
         first_value(id_cliente) OVER w AS primeiro,
         last_value(id_cliente) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS atual,
         CASE WHEN lag(id_cliente) OVER w IS DISTINCT FROM id_cliente AND row_number() OVER w > 1 THEN 1 ELSE 0 END
           AS muda
  FROM valid
  WINDOW w AS (PARTITION BY id_endereco ORDER BY data_evento, data_processamento, arquivo, linha_arquivo))
SELECT id_endereco, count(DISTINCT id_cliente) AS proprietarios, any_value(primeiro) AS primeiro,
       any_value(atual) AS atual, CAST(sum(muda) AS BIGINT) AS mudancas
FROM o GROUP BY id_endereco HAVING count(DISTINCT id_cliente) >= 2
"""

CLIENTES_TYPED_PROJECTION = f"""
WITH {_WS_CTE},
t AS (SELECT *, {_s('id_cliente')} AS s_id, lower({_s('status')}) AS s_status,
             substr(data_nascimento, 1, 10) AS s_birth,
             regexp_replace({_s('data_evento')}, '{v._WS_CLASS}+', ' ', 'g') AS e
      FROM clientes)
SELECT arquivo, linha_arquivo,
  CASE WHEN regexp_full_match(s_id, '[+-]?[0-9]+') THEN try_cast(s_id AS BIGINT) END AS id_cliente,
  nome, email, cpf,
  CASE WHEN {_date_ok('s_birth')} THEN CAST(s_birth AS DATE) END AS data_nascimento,
  CASE WHEN s_status IN ('ativo', 'inativo', 'suspenso') THEN s_status END AS status,
  CASE WHEN regexp_full_match(e, '{_DATE} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') AND substr(e, 1, 4) <> '0000'
        AND try_cast(split_part(e, ' ', 1) AS DATE) IS NOT NULL
        AND try_cast(split_part(split_part(e, ' ', 2), ':', 1) AS INTEGER) < 24
        AND try_cast(split_part(split_part(e, ' ', 2), ':', 2) AS INTEGER) < 60
        AND try_cast(split_part(split_part(e, ' ', 2), ':', 3) AS INTEGER) < 60
       THEN CAST(strptime(e, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS data_evento,
  canal, data_processamento
FROM t
"""


def _rejected_rows(records_sql: str, source: str, columns: str) -> str:
    return f"""
WITH r AS ({records_sql}),
lists AS (SELECT arquivo, linha, list(campo ORDER BY ordem) AS campos, list(motivo ORDER BY ordem) AS erros
          FROM r GROUP BY arquivo, linha)
SELECT {columns}, l.campos, l.erros
FROM (SELECT DISTINCT * FROM {source}) s JOIN lists l ON l.arquivo = s.arquivo AND l.linha = s.linha_arquivo
"""


CLIENTES_REJECTED_ROWS = _rejected_rows(
    v.CLIENTES_REJECTIONS_STANDARD_ORDERED, "clientes",
    "s.arquivo, s.linha_arquivo, s.id_cliente, s.nome, s.email, s.cpf, s.data_nascimento, s.status, s.data_evento, "
    "s.canal, s.data_processamento",
)

ENDERECOS_REJECTED_ROWS = _rejected_rows(
    v.ENDERECOS_REJECTIONS_STANDARD_ORDERED, "enderecos",
    "s.arquivo, s.linha_arquivo, s.id_endereco, s.id_cliente, s.cep, s.logradouro, s.numero, s.bairro, s.cidade, "
    "s.estado, s.data_evento, s.complemento, s.data_processamento",
)

MART_CATALOG_EXPORT = f"""
SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _STATE_MART_COLUMNS.split(", "))} FROM ({STATE_MART})
"""

# One label for each pair of counter registrations that clerks have reviewed.
DUPLICATE_CUSTOMER_PAIRS_LABELLED = r"""
WITH clear AS (
  SELECT least(id_cadastro_a, id_cadastro_b) AS id_menor, greatest(id_cadastro_a, id_cadastro_b) AS id_maior,
         regexp_replace(lower(veredito), '^\s+|\s+$', '', 'g') AS v, revisado_em, id_revisao
  FROM revisoes
  WHERE id_cadastro_a <> id_cadastro_b
    AND id_cadastro_a IN (SELECT id_cadastro FROM cadastros) AND id_cadastro_b IN (SELECT id_cadastro FROM cadastros)
)
SELECT id_menor, id_maior, last(v ORDER BY revisado_em NULLS FIRST, id_revisao) = 'mesma pessoa' AS mesma_pessoa,
       count(*)::BIGINT AS revisoes, count(DISTINCT v) = 1 AS unanime
FROM clear WHERE v IN ('mesma pessoa', 'pessoas diferentes') GROUP BY ALL
"""
