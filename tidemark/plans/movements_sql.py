"""What the reports on customers' movements return, as DuckDB SQL over views named
``clientes`` and ``enderecos``: each day's snapshot is built anew from all rows up to it."""

from tidemark.plans import validation_sql as v

_DAY_ENDS = f"""
valid AS MATERIALIZED ({v.CLIENTES_VALID_STANDARD}),
calendar AS (SELECT CAST(unnest(generate_series(min(data_processamento), max(data_processamento), INTERVAL 1 DAY)) AS DATE) AS dia FROM clientes),
ends AS MATERIALIZED (
  SELECT dia, id_cliente, arg_max(status, (data_evento, data_processamento, arquivo, linha_arquivo)) AS status
  FROM calendar JOIN valid ON data_processamento <= dia GROUP BY 1, 2)"""

ACTIVE_CUSTOMER_MOVEMENTS_DAILY = f"""
WITH {_DAY_ENDS},
moves AS (
  SELECT coalesce(n.dia, CAST(o.dia + INTERVAL 1 DAY AS DATE)) AS dia, n.status AS agora, o.status AS antes
  FROM ends n FULL JOIN ends o ON o.id_cliente = n.id_cliente AND o.dia + INTERVAL 1 DAY = n.dia)
SELECT dia, count(*) FILTER (WHERE agora = 'ativo') AS ativos,
  count(*) FILTER (WHERE agora = 'ativo' AND antes IS NULL) AS novos,
  count(*) FILTER (WHERE agora = 'ativo' AND antes <> 'ativo') AS ativados,
  count(*) FILTER (WHERE agora <> 'ativo' AND antes = 'ativo') AS perdidos
FROM calendar LEFT JOIN moves USING (dia) GROUP BY 1
"""

#: Without the model's columns.
DEACTIVATIONS_HOLDOUT = f"""
WITH {_DAY_ENDS},
held_out AS (SELECT CAST(unnest(generate_series(DATE '2026-02-15', DATE '2026-03-01', INTERVAL 1 DAY)) AS DATE) AS dia),
judged AS (
  SELECT a.dia, EXISTS (SELECT 1 FROM ends b WHERE b.id_cliente = a.id_cliente AND b.status <> 'ativo'
                        AND b.dia > a.dia AND b.dia <= a.dia + INTERVAL 30 DAY) AS saiu
  FROM ends a WHERE a.status = 'ativo')
SELECT dia, count(saiu) AS ativos, count(*) FILTER (WHERE saiu) AS sairam, avg(CAST(saiu AS INT)) AS taxa
FROM held_out LEFT JOIN judged USING (dia) GROUP BY 1
"""

ADDRESS_CHANGES_ON_CLOSED_ACCOUNTS = f"""
WITH c AS MATERIALIZED ({v.CLIENTES_VALID_STANDARD}), e AS MATERIALIZED ({v.ENDERECOS_VALID_STANDARD}),
states AS (
  SELECT e.arquivo, e.linha_arquivo, e.id_endereco, e.id_cliente, e.data_evento,
    arg_max({{'status': c.status, 'evento': c.data_evento}}, (c.data_evento, c.data_processamento, c.arquivo, c.linha_arquivo)) AS s
  FROM e JOIN c ON c.id_cliente = e.id_cliente AND c.data_evento <= e.data_evento GROUP BY ALL)
SELECT arquivo, linha_arquivo, id_endereco, id_cliente, data_evento, s.status AS status, s.evento AS evento_cliente
FROM states WHERE s.status IN ('inativo', 'suspenso')
"""
