"""A small delivery with every rule broken once, its expected rejection log
and expected mart. The names, e-mails and numbers are made up for the tests."""

import datetime as dt

from pyspark.sql import SparkSession

from tidemark.sources.feeds import CLIENTES_SCHEMA, ENDERECOS_SCHEMA

DAY = dt.date(2026, 3, 23)
FILE = "entrada/2026-03-23/remessa.xlsx"

CLIENTES = [
    (1, "1", "C01", "c01@example.com", "000.000.001-00", "1990-12-31", "ativo", "2024-01-10 09:00:00"),
    (2, "2", "C02", "c02@example.com", "000.000.002-00", "1985-03-01", "ativo", "2024-01-10 09:00:00"),
    (3, "3", "C03", "c03@example.com", "000.000.003-00", "2000-02-29", "ATIVO", "2024-01-10 09:00:00"),
    (4, "4", "C04", "c04@example.com", "000.000.004-00", "1970-01-01", "suspenso", "2024-01-10 09:00:00"),
    (5, "5", "C05", "c05@example.com", "000.000.005-00", "1995-03-23", "ativo", "2024-01-10 09:00:00"),
    (6, "6", "C06", None, "000.000.006-00", "1990-01-01", "ativo", "2024-01-10 09:00:00"),
    (7, "1", "C01", "c01.new@example.com", "000.000.001-00", "1990-12-31", "ativo", "2024-02-01 09:00:00"),
    (8, "2", "C02", "c02@example.com", "000.000.002-00", "1985-03-01", "inativo", "2024-02-01 09:00:00"),
    (9, "3", "C03", "c03.old@example.com", "000.000.003-00", "2000-02-29", "inativo", "2023-12-01 09:00:00"),
    (10, "5", "C05", "c05.tie@example.com", "000.000.005-00", "1995-03-23", "ativo", "2024-01-10 09:00:00"),
    (11, "11", "C11", "c11@example.com", "12345678910", "1990-01-01", "ativo", "2024-01-10 09:00:00"),
    (12, "12", "C12", "invalido_email", "000.000.012-00", "1990-01-01", "ativo", "2024-01-10 09:00:00"),
    (13, "13", "C13", "c13@example.com", "000.000.013-00", "1990-01-01", "pendente", "2024-01-10 09:00:00"),
    (14, "14", "C14", "c14@example.com", "000.000.014-00", "01/01/1990", "ativo", "2024-01-10 09:00:00"),
    (15, "15", "C15", "c15@example.com", "000.000.015-00", "1990-01-01", "ativo", "2024-01-10"),
    (16, "16", None, "c16@example.com", "000.000.016-00", "1990-01-01", "ativo", "2024-01-10 09:00:00"),
]

ENDERECOS = [
    (1, "101", "1", "01000-001", "Rua A", "1", "B1", "X", "SP", "2024-01-10 09:00:00"),
    (2, "102", "1", "20000002", "Rua B", "2", "B2", "Y", "rj", "2024-01-10 09:00:00"),
    (3, "103", "2", "30000-003", "Rua C", "3", "B3", "Z", "MG", "2024-01-10 09:00:00"),
    (4, "104", "3", "40000-004", "Rua D", "s/n", "B4", "W", "BA", "2024-01-10 09:00:00"),
    (5, "105", "4", "50000-005", "Rua E", "5", "B5", "V", "PE", "2024-01-10 09:00:00"),
    (6, "101", "1", "01000-006", "Rua F", "6", "B1", "X", "SP", "2024-02-01 09:00:00"),
    (7, "104", "3", "40000-007", "Rua G", "7", "B4", "W", "BA", "2023-12-01 09:00:00"),
    (8, "106", "2", "60000-008", "Rua H", "8", "B6", "U", "CE", "2024-01-10 09:00:00"),
    (9, "106", "3", "60000-008", "Rua H", "8", "B6", "U", "CE", "2024-02-01 09:00:00"),
    (10, "107", "4", "70000-010", "Rua I", "10", "B7", "T", "ZZ", "2024-01-10 09:00:00"),
    (11, "111", "1", "01000-011", "Rua J", "11", "B1", "X", "SPP", "2024-01-10 09:00:00"),
    (12, "112", "999", "01000-012", "Rua K", "12", "B1", "X", "SP", "2024-01-10 09:00:00"),
    (13, "113", "1", "01000-013", None, "13", "B1", "X", "SP", "2024-01-10 09:00:00"),
    (14, "114", "1", "01000-014", "Rua L", None, "B1", "X", "SP", "2024-01-10 09:00:00"),
    (15, "115", "1", "01000-015", "Rua M", "15", "B1", "X", "SP", "2024-01-10"),
]

REQ = "campo obrigatório ausente/vazio"
EXPECTED_REJECTIONS = [
    (6, "clientes", "email", None, REQ),
    (6, "clientes", "email", None, "e-mail inválido"),
    (11, "clientes", "cpf", "12345678910", "CPF inválido (formato XXX.XXX.XXX-XX)"),
    (12, "clientes", "email", "invalido_email", "e-mail inválido"),
    (13, "clientes", "status", "pendente", "status inválido (ativo|inativo|suspenso)"),
    (14, "clientes", "data_nascimento", "01/01/1990", "data inválida (YYYY-MM-DD)"),
    (15, "clientes", "data_evento", "2024-01-10", "data_evento inválido (YYYY-MM-DD HH:MM:SS)"),
    (16, "clientes", "nome", None, REQ),
    (11, "enderecos", "estado", "SPP", "UF inválida (2 letras)"),
    (12, "enderecos", "id_cliente", "999", "integridade referencial: id_cliente inexistente em clientes"),
    (13, "enderecos", "logradouro", None, REQ),
    (14, "enderecos", "numero", None, REQ),
    (15, "enderecos", "data_evento", "2024-01-10", "data_evento inválido (YYYY-MM-DD HH:MM:SS)"),
]

EXPECTED_MART = [
    (1, "c01.new@example.com", 101, "01000-006", "SP", 36),
    (1, "c01.new@example.com", 102, "20000-002", "RJ", 36),
    (3, "c03@example.com", 104, "40000-004", "BA", 26),
    (3, "c03@example.com", 106, "60000-008", "CE", 26),
    (5, "c05.tie@example.com", None, None, None, 31),
]


def frames(spark: SparkSession):
    c = spark.createDataFrame(
        [(FILE, r[0], *r[1:], None, DAY) for r in CLIENTES], CLIENTES_SCHEMA
    )
    e = spark.createDataFrame(
        [(FILE, r[0], *r[1:], None, DAY) for r in ENDERECOS], ENDERECOS_SCHEMA
    )
    return c, e
