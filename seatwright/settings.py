"""The nine planning settings, loaded from the ``parametro`` key-value table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from seatwright.errors import InvalidSetting

_MAX_LONG = 2**63 - 1

# Inclusive (min, max) range for each required key. There are no defaults.
VALID_RANGES = {
    "ano_planejamento": (0, _MAX_LONG),
    "otimiza_dentro_do_ano": (0, 1),
    "possibilita_abertura_novas_turmas": (0, 1),
    "qtd_max_alunos": (1, _MAX_LONG),
    "qtd_professores_acd": (0, _MAX_LONG),
    "qtd_professores_pedagogico": (0, _MAX_LONG),
    "custo_aluno": (0, _MAX_LONG),
    "custo_professor": (0, _MAX_LONG),
    "limite_custo": (0, _MAX_LONG),
}

_KEYS_SQL = ", ".join(f"'{key}'" for key in VALID_RANGES)
_PARSE_INTEGER_SQL = (
    r"try_cast(regexp_extract(valor, r'^ *([+-]?[0-9]+) *\z') AS BIGINT)"
)


def _validate_stored_parameters(parameters_df: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{key}' THEN number BETWEEN {low} AND {high}"
        for key, (low, high) in VALID_RANGES.items()
    )
    in_range = f"CASE chave {when_clauses} END"
    return (
        parameters_df.filter(f"chave IN ({_KEYS_SQL})")
        .selectExpr("chave", f"{_PARSE_INTEGER_SQL} AS number")
        .selectExpr(
            "chave",
            f"IF({in_range}, number, NULL) AS valor",
            f"CASE WHEN number IS NULL THEN 'not_integer' WHEN {in_range} THEN 'ok' ELSE 'out_of_range' END AS status",
        )
    )


def check_parameters(parameters_df: DataFrame) -> DataFrame:
    """Return each required key with its value and validation status: ok, missing, not_integer or out_of_range."""
    required_df = parameters_df.sparkSession.sql(
        f"SELECT explode(array({_KEYS_SQL})) AS chave"
    )
    return required_df.join(
        _validate_stored_parameters(parameters_df), "chave", "left"
    ).fillna({"status": "missing"})


@dataclass(frozen=True)
class Settings:
    """Validated settings. An invalid setting raises on access, so a job fails only on the settings it uses."""

    values: Mapping[str, int]
    problems: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, parameters_df: DataFrame) -> Settings:
        values, errors = {}, {}
        for key, value, status in _validate_stored_parameters(parameters_df).collect():
            if status != "ok":
                errors[key] = status
            elif values.setdefault(key, value) != value:
                errors[key] = "conflicting"
        return cls(values, errors)

    def replace(self, **overrides: int) -> Settings:
        """Return a copy with ``overrides`` applied. The stored table is not modified."""
        for key, value in overrides.items():
            if key not in VALID_RANGES:
                raise InvalidSetting(f"setting {key} is unknown")
            if not isinstance(value, int):
                raise InvalidSetting(f"setting {key} is not_integer")
            if not VALID_RANGES[key][0] <= value <= VALID_RANGES[key][1]:
                raise InvalidSetting(f"setting {key} is out_of_range")
        errors = {
            key: status for key, status in self.problems.items() if key not in overrides
        }
        return Settings(
            {**self.values, **{key: int(value) for key, value in overrides.items()}},
            errors,
        )

    def require(self, *keys: str) -> None:
        """Raise ``InvalidSetting`` if any of ``keys`` is missing or invalid. Checks all nine by default."""
        invalid_keys = [
            key
            for key in keys or VALID_RANGES
            if key in self.problems or key not in self.values
        ]
        if invalid_keys:
            raise InvalidSetting(
                "; ".join(
                    f"setting {key} is {self.problems.get(key, 'missing')}"
                    for key in invalid_keys
                )
            )

    def __getitem__(self, key: str) -> int:
        self.require(key)
        return self.values[key]

    @property
    def year(self) -> int:
        return self["ano_planejamento"]

    @property
    def same_year(self) -> bool:
        """Whether the run replans the current year, in which case no students are promoted."""
        return self["otimiza_dentro_do_ano"] == 1

    @property
    def highest_expanding_grade(self) -> int:
        """Highest grade in which applicants count towards demand: 100 if new classes are enabled, otherwise 0."""
        return 100 * self["possibilita_abertura_novas_turmas"]

    @property
    def class_size(self) -> int:
        return self["qtd_max_alunos"]

    @property
    def teachers_per_class(self) -> int:
        return self["qtd_professores_acd"] + self["qtd_professores_pedagogico"]

    @property
    def student_cost(self) -> int:
        return self["custo_aluno"]

    @property
    def class_cost(self) -> int:
        return self.teachers_per_class * self["custo_professor"]

    @property
    def budget(self) -> int:
        return self["limite_custo"]
