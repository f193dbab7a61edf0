"""The standard validation stated as DuckDB SQL, over views named
``clientes`` and ``enderecos``.

These statements say what the Spark jobs must return for the validation
reports, the snapshots and the mart. They are kept independent of the Spark
code (own parsing, own joins) so comparing the two checks both.
"""

from tidemark.functions.text import WHITESPACE_CODEPOINTS

# White space to strip, as a DuckDB expression, and as an RE2 class.
_WS = " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS)
_WS_CLASS = "[" + "".join(f"\\x{{{c:04X}}}" for c in WHITESPACE_CODEPOINTS) + "]"

_DATE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# Per distinct customer row: stripped texts and one flag per check.
CLIENTES_FLAGS_CTE = f"""
ws AS (SELECT {_WS} AS w),
c_src AS (SELECT DISTINCT arquivo, linha_arquivo, id_cliente, nome, email, cpf, data_nascimento, status,
                          data_evento, canal, data_processamento FROM clientes),
c_txt AS (
  SELECT *,
    trim(id_cliente, (SELECT w FROM ws)) AS s_id,
    trim(email, (SELECT w FROM ws)) AS s_email,
    lower(trim(status, (SELECT w FROM ws))) AS s_status,
    substr(data_nascimento, 1, 10) AS s_birth,
    regexp_replace(trim(data_evento, (SELECT w FROM ws)), '{_WS_CLASS}+', ' ', 'g') AS s_event
  FROM c_src
),
c_flags AS (
  SELECT *,
    coalesce(trim(id_cliente, (SELECT w FROM ws)) = '', true) AS b_id,
    coalesce(trim(nome, (SELECT w FROM ws)) = '', true) AS b_nome,
    coalesce(trim(email, (SELECT w FROM ws)) = '', true) AS b_email,
    coalesce(trim(cpf, (SELECT w FROM ws)) = '', true) AS b_cpf,
    coalesce(trim(data_nascimento, (SELECT w FROM ws)) = '', true) AS b_birth,
    coalesce(trim(status, (SELECT w FROM ws)) = '', true) AS b_status,
    coalesce(trim(data_evento, (SELECT w FROM ws)) = '', true) AS b_event,
    NOT coalesce(regexp_full_match(cpf, '[0-9]{{3}}\\.[0-9]{{3}}\\.[0-9]{{3}}-[0-9]{{2}}'), false) AS f_cpf,
    NOT coalesce(regexp_full_match(s_email, '[^@]+@[^@]+\\.[^@]+'), false) AS f_email,
    NOT coalesce(regexp_full_match(s_birth, '{_DATE}') AND substr(s_birth, 1, 4) <> '0000'
                 AND try_cast(s_birth AS DATE) IS NOT NULL, false) AS f_birth,
    NOT coalesce(s_status IN ('ativo', 'inativo', 'suspenso'), false) AS f_status,
    NOT coalesce(regexp_full_match(s_event, '{_DATE} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                 AND substr(s_event, 1, 4) <> '0000'
                 AND try_cast(split_part(s_event, ' ', 1) AS DATE) IS NOT NULL
                 AND try_cast(split_part(split_part(s_event, ' ', 2), ':', 1) AS INTEGER) < 24
                 AND try_cast(split_part(split_part(s_event, ' ', 2), ':', 2) AS INTEGER) < 60
                 AND try_cast(split_part(split_part(s_event, ' ', 2), ':', 3) AS INTEGER) < 60, false) AS f_event,
    NOT coalesce(regexp_full_match(s_id, '[+-]?[0-9]+') AND try_cast(s_id AS BIGINT) IS NOT NULL, false) AS f_key
  FROM c_txt
),
c_valid AS (
  SELECT arquivo, linha_arquivo, CAST(s_id AS BIGINT) AS id_cliente, nome, email, cpf,
         CAST(s_birth AS DATE) AS data_nascimento, s_status AS status,
         CAST(strptime(s_event, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS data_evento, canal, data_processamento
  FROM c_flags
  WHERE NOT (b_id OR b_nome OR b_email OR b_cpf OR b_birth OR b_status OR b_event
             OR f_cpf OR f_email OR f_birth OR f_status OR f_event OR (f_key AND NOT b_id))
)"""

_REQ = "campo obrigatório ausente/vazio"

CLIENTES_REJECTIONS_STANDARD_ORDERED = f"""
WITH {CLIENTES_FLAGS_CTE}
SELECT ordem, arquivo, linha_arquivo AS linha, 'clientes' AS entidade, campo, valor, motivo, data_processamento FROM (
  SELECT *, 1 AS ordem, 'id_cliente' AS campo, id_cliente AS valor, '{_REQ}' AS motivo FROM c_flags WHERE b_id
  UNION ALL SELECT *, 2 AS ordem, 'nome', nome, '{_REQ}' FROM c_flags WHERE b_nome
  UNION ALL SELECT *, 3 AS ordem, 'email', email, '{_REQ}' FROM c_flags WHERE b_email
  UNION ALL SELECT *, 4 AS ordem, 'cpf', cpf, '{_REQ}' FROM c_flags WHERE b_cpf
  UNION ALL SELECT *, 5 AS ordem, 'data_nascimento', data_nascimento, '{_REQ}' FROM c_flags WHERE b_birth
  UNION ALL SELECT *, 6 AS ordem, 'status', status, '{_REQ}' FROM c_flags WHERE b_status
  UNION ALL SELECT *, 7 AS ordem, 'data_evento', data_evento, '{_REQ}' FROM c_flags WHERE b_event
  UNION ALL SELECT *, 8 AS ordem, 'cpf', cpf, 'CPF inválido (formato XXX.XXX.XXX-XX)' FROM c_flags WHERE f_cpf
  UNION ALL SELECT *, 9 AS ordem, 'email', email, 'e-mail inválido' FROM c_flags WHERE f_email
  UNION ALL SELECT *, 10 AS ordem, 'data_nascimento', data_nascimento, 'data inválida (YYYY-MM-DD)' FROM c_flags WHERE f_birth
  UNION ALL SELECT *, 11 AS ordem, 'status', status, 'status inválido (ativo|inativo|suspenso)' FROM c_flags WHERE f_status
  UNION ALL SELECT *, 12 AS ordem, 'data_evento', data_evento, 'data_evento inválido (YYYY-MM-DD HH:MM:SS)' FROM c_flags WHERE f_event
  UNION ALL SELECT *, 13 AS ordem, 'id_cliente', id_cliente, 'chave inválida (inteiro)' FROM c_flags WHERE f_key AND NOT b_id
)
"""

CLIENTES_REJECTIONS_STANDARD = f"""
SELECT arquivo, linha, entidade, campo, valor, motivo, data_processamento FROM ({CLIENTES_REJECTIONS_STANDARD_ORDERED})
"""

CLIENTES_VALID_STANDARD = f"""
WITH {CLIENTES_FLAGS_CTE}
SELECT * FROM c_valid
"""

VALID_CUSTOMER_KEYS = f"""
WITH {CLIENTES_FLAGS_CTE}
SELECT DISTINCT data_processamento, id_cliente FROM c_valid
"""

ENDERECOS_FLAGS_CTE = f"""
{CLIENTES_FLAGS_CTE},
known AS (SELECT DISTINCT data_processamento, id_cliente FROM c_valid),
e_src AS (SELECT DISTINCT arquivo, linha_arquivo, id_endereco, id_cliente, cep, logradouro, numero, bairro, cidade,
                          estado, data_evento, complemento, data_processamento FROM enderecos),
e_txt AS (
  SELECT e.*,
    trim(e.id_endereco, (SELECT w FROM ws)) AS s_id,
    trim(e.id_cliente, (SELECT w FROM ws)) AS s_owner,
    trim(e.cep, (SELECT w FROM ws)) AS s_cep,
    upper(trim(e.estado, (SELECT w FROM ws))) AS s_uf,
    regexp_replace(trim(e.data_evento, (SELECT w FROM ws)), '{_WS_CLASS}+', ' ', 'g') AS s_event
  FROM e_src e
),
e_owner AS (
  SELECT t.*, CASE WHEN regexp_full_match(s_owner, '[+-]?[0-9]+') THEN try_cast(s_owner AS BIGINT) END AS owner_key
  FROM e_txt t
),
e_flags AS (
  SELECT o.*,
    coalesce(trim(o.id_endereco, (SELECT w FROM ws)) = '', true) AS b_id,
    coalesce(trim(o.id_cliente, (SELECT w FROM ws)) = '', true) AS b_owner,
    coalesce(trim(o.cep, (SELECT w FROM ws)) = '', true) AS b_cep,
    coalesce(trim(o.logradouro, (SELECT w FROM ws)) = '', true) AS b_logradouro,
    coalesce(trim(o.numero, (SELECT w FROM ws)) = '', true) AS b_numero,
    coalesce(trim(o.bairro, (SELECT w FROM ws)) = '', true) AS b_bairro,
    coalesce(trim(o.cidade, (SELECT w FROM ws)) = '', true) AS b_cidade,
    coalesce(trim(o.estado, (SELECT w FROM ws)) = '', true) AS b_estado,
    coalesce(trim(o.data_evento, (SELECT w FROM ws)) = '', true) AS b_event,
    NOT coalesce(regexp_full_match(s_cep, '[0-9]{{5}}-?[0-9]{{3}}'), false) AS f_cep,
    NOT coalesce(regexp_full_match(s_uf, '[A-Z]{{2}}'), false) AS f_uf,
    NOT EXISTS (SELECT 1 FROM known k WHERE k.data_processamento = o.data_processamento
                AND k.id_cliente = o.owner_key) AS f_owner,
    NOT coalesce(regexp_full_match(s_event, '{_DATE} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                 AND substr(s_event, 1, 4) <> '0000'
                 AND try_cast(split_part(s_event, ' ', 1) AS DATE) IS NOT NULL
                 AND try_cast(split_part(split_part(s_event, ' ', 2), ':', 1) AS INTEGER) < 24
                 AND try_cast(split_part(split_part(s_event, ' ', 2), ':', 2) AS INTEGER) < 60
                 AND try_cast(split_part(split_part(s_event, ' ', 2), ':', 3) AS INTEGER) < 60, false) AS f_event,
    NOT coalesce(regexp_full_match(s_id, '[+-]?[0-9]+') AND try_cast(s_id AS BIGINT) IS NOT NULL, false) AS f_key
  FROM e_owner o
),
e_valid AS (
  SELECT arquivo, linha_arquivo, CAST(s_id AS BIGINT) AS id_endereco, owner_key AS id_cliente,
         substr(s_cep, 1, 5) || '-' || substr(s_cep, -3) AS cep, logradouro, numero, bairro, cidade, s_uf AS estado,
         CAST(strptime(s_event, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS data_evento, complemento, data_processamento
  FROM e_flags
  WHERE NOT (b_id OR b_owner OR b_cep OR b_logradouro OR b_numero OR b_bairro OR b_cidade OR b_estado OR b_event
             OR f_cep OR f_uf OR f_owner OR f_event OR (f_key AND NOT b_id))
)"""

ENDERECOS_REJECTIONS_STANDARD_ORDERED = f"""
WITH {ENDERECOS_FLAGS_CTE}
SELECT ordem, arquivo, linha_arquivo AS linha, 'enderecos' AS entidade, campo, valor, motivo, data_processamento FROM (
  SELECT *, 1 AS ordem, 'id_endereco' AS campo, id_endereco AS valor, '{_REQ}' AS motivo FROM e_flags WHERE b_id
  UNION ALL SELECT *, 2 AS ordem, 'id_cliente', id_cliente, '{_REQ}' FROM e_flags WHERE b_owner
  UNION ALL SELECT *, 3 AS ordem, 'cep', cep, '{_REQ}' FROM e_flags WHERE b_cep
  UNION ALL SELECT *, 4 AS ordem, 'logradouro', logradouro, '{_REQ}' FROM e_flags WHERE b_logradouro
  UNION ALL SELECT *, 5 AS ordem, 'numero', numero, '{_REQ}' FROM e_flags WHERE b_numero
  UNION ALL SELECT *, 6 AS ordem, 'bairro', bairro, '{_REQ}' FROM e_flags WHERE b_bairro
  UNION ALL SELECT *, 7 AS ordem, 'cidade', cidade, '{_REQ}' FROM e_flags WHERE b_cidade
  UNION ALL SELECT *, 8 AS ordem, 'estado', estado, '{_REQ}' FROM e_flags WHERE b_estado
  UNION ALL SELECT *, 9 AS ordem, 'data_evento', data_evento, '{_REQ}' FROM e_flags WHERE b_event
  UNION ALL SELECT *, 10 AS ordem, 'cep', cep, 'CEP inválido (XXXXX-XXX ou XXXXXXXX)' FROM e_flags WHERE f_cep
  UNION ALL SELECT *, 11 AS ordem, 'estado', estado, 'UF inválida (2 letras)' FROM e_flags WHERE f_uf
  UNION ALL SELECT *, 12 AS ordem, 'id_cliente', id_cliente, 'integridade referencial: id_cliente inexistente em clientes'
    FROM e_flags WHERE f_owner
  UNION ALL SELECT *, 13 AS ordem, 'data_evento', data_evento, 'data_evento inválido (YYYY-MM-DD HH:MM:SS)' FROM e_flags WHERE f_event
  UNION ALL SELECT *, 14 AS ordem, 'id_endereco', id_endereco, 'chave inválida (inteiro)' FROM e_flags WHERE f_key AND NOT b_id
)
"""

ENDERECOS_REJECTIONS_STANDARD = f"""
SELECT arquivo, linha, entidade, campo, valor, motivo, data_processamento FROM ({ENDERECOS_REJECTIONS_STANDARD_ORDERED})
"""

ENDERECOS_VALID_STANDARD = f"""
WITH {ENDERECOS_FLAGS_CTE}
SELECT * FROM e_valid
"""

_SNAPSHOTS_CTE = f"""
{ENDERECOS_FLAGS_CTE},
c_snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY data_evento DESC, data_processamento DESC,
                                 arquivo DESC, linha_arquivo DESC) AS rn FROM c_valid) WHERE rn = 1
),
e_snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_endereco ORDER BY data_evento DESC, data_processamento DESC,
                                 arquivo DESC, linha_arquivo DESC) AS rn FROM e_valid) WHERE rn = 1
)"""

STAGE_CLIENTES = f"""
WITH {_SNAPSHOTS_CTE}
SELECT id_cliente, arquivo, linha_arquivo, nome, email, cpf, data_nascimento, status, data_evento, canal,
       data_processamento FROM c_snap
"""

STAGE_ENDERECOS = f"""
WITH {_SNAPSHOTS_CTE}
SELECT id_endereco, arquivo, linha_arquivo, id_cliente, cep, logradouro, numero, bairro, cidade, estado,
       data_evento, complemento, data_processamento FROM e_snap
"""

# The mart as of 2026-04-01, without the update-time columns.
MART = f"""
WITH {_SNAPSHOTS_CTE}
SELECT c.id_cliente, c.arquivo, c.linha_arquivo, c.nome, c.email, c.cpf, c.data_nascimento, c.status,
       c.data_evento, c.canal, c.data_processamento, e.id_endereco, e.arquivo AS arquivo_endereco,
       e.linha_arquivo AS linha_arquivo_endereco, e.cep, e.logradouro, e.numero, e.bairro, e.cidade, e.estado,
       e.data_evento AS data_evento_endereco, e.complemento, e.data_processamento AS data_processamento_endereco,
       CAST(2026 - year(c.data_nascimento) AS INTEGER) AS idade
FROM c_snap c LEFT JOIN e_snap e ON e.id_cliente = c.id_cliente
WHERE c.status = 'ativo'
"""
