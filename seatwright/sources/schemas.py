"""Declared schemas of the stored tables. The Portuguese table and column names are part of the data contract."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CELL_KEY = ["escola_id", "serie_id"]
"""Key of a cell: one school and grade, the level at which classes are planned."""

BLOCK_KEY = [*CELL_KEY, "cluster"]
"""Key of a block: the students from one former class (``cluster``) who are assigned to the same cell."""

CONTACT_COLUMNS = [
    "email_aluno",
    "telefone_aluno",
    "nome_responsavel",
    "telefone_responsavel",
    "nome_escola_origem",
]

# The two student kinds. A student code has the format "<kind>_<id>".
ENROLLED = "matriculado"
APPLICANT = "formulario"

_LONG = LongType()
_FLAG = IntegerType()
_TEXT = StringType()
_CONTACT_COLUMN_TYPES = dict.fromkeys(CONTACT_COLUMNS, _TEXT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "aluno": _build_schema(
        id=_LONG,
        nome=_TEXT,
        cpf=_TEXT,
        turma_id=_LONG,
        reprova=_FLAG,
        continua=_FLAG,
        **_CONTACT_COLUMN_TYPES,
    ),
    "formulario_inscricao": _build_schema(
        id=_LONG,
        nome=_TEXT,
        cpf=_TEXT,
        escola_id=_LONG,
        serie_id=_LONG,
        ano_referencia=_LONG,
        data_inscricao=_TEXT,
        **_CONTACT_COLUMN_TYPES,
    ),
    "turma": _build_schema(turma_id=_LONG, escola_id=_LONG, serie_id=_LONG),
    "serie": _build_schema(serie_id=_LONG, nome=_TEXT, ativa=_FLAG),
    "escola": _build_schema(escola_id=_LONG, regiao_id=_LONG),
    "regiao": _build_schema(regiao_id=_LONG, nome=_TEXT),
    "parametro": _build_schema(chave=_TEXT, valor=_TEXT),
    "rascunho_turma": _build_schema(
        turma_id=_LONG, nome=_TEXT, escola_id=_LONG, serie_id=_LONG, aberta=_FLAG
    ),
    "rascunho_aluno": _build_schema(id=_LONG, turma_id=_LONG),
    "rascunho_formulario": _build_schema(id=_LONG, turma_id=_LONG),
}

PLANNING_TABLES = (
    "aluno",
    "formulario_inscricao",
    "turma",
    "serie",
    "escola",
    "regiao",
    "parametro",
)
DRAFT_TABLES = ("rascunho_turma", "rascunho_aluno", "rascunho_formulario")

ID_COLUMNS = {
    "aluno": "id",
    "formulario_inscricao": "id",
    "turma": "turma_id",
    "serie": "serie_id",
    "escola": "escola_id",
    "regiao": "regiao_id",
    "rascunho_turma": "turma_id",
}
