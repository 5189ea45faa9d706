"""Tests for loading and validating settings."""

import pytest

from seatwright import InvalidSetting, Settings
from seatwright.settings import check_parameters
from tests import networks
from tests.laws import collect_sorted_tuples

STORED_PARAMETERS = [
    ("ano_planejamento", " +02026 "),
    ("otimiza_dentro_do_ano", "2"),
    ("possibilita_abertura_novas_turmas", "-0"),
    ("qtd_max_alunos", "0"),
    ("qtd_professores_acd", "12.0"),
    ("qtd_professores_pedagogico", "1\n"),
    ("custo_aluno", "-1"),
    ("Custo_Professor", "5"),
    ("limite_custo", "9223372036854775808"),
]


def test_check_parameters_reports_status_for_every_key(spark):
    assert {
        key: rest
        for key, *rest in collect_sorted_tuples(
            check_parameters(
                networks.to_dataframe(spark, "parametro", STORED_PARAMETERS)
            )
        )
    } == {
        "ano_planejamento": [2026, "ok"],
        "otimiza_dentro_do_ano": [None, "out_of_range"],
        "possibilita_abertura_novas_turmas": [0, "ok"],
        "qtd_max_alunos": [None, "out_of_range"],
        "qtd_professores_acd": [None, "not_integer"],
        "qtd_professores_pedagogico": [None, "not_integer"],
        "custo_aluno": [None, "out_of_range"],
        "custo_professor": [None, "missing"],
        "limite_custo": [None, "not_integer"],
    }


def test_invalid_setting_raises_only_on_access(spark):
    settings = Settings.load(
        networks.to_dataframe(spark, "parametro", STORED_PARAMETERS)
    )
    assert settings.year == 2026
    with pytest.raises(InvalidSetting, match="qtd_max_alunos is out_of_range"):
        settings.class_size
    assert settings.replace(qtd_max_alunos=20).class_size == 20


def test_rejects_key_with_conflicting_values(spark):
    settings = Settings.load(
        networks.to_dataframe(
            spark, "parametro", [*networks.make_parameter_rows(), ("custo_aluno", "11")]
        )
    )
    with pytest.raises(InvalidSetting, match="custo_aluno is conflicting"):
        settings.require()


@pytest.mark.parametrize(
    "override", [{"qtd_max_alunos": 0}, {"custo_aluno": 1.5}, {"seats": 3}]
)
def test_rejects_invalid_overrides(override):
    with pytest.raises(InvalidSetting):
        Settings(networks.DEFAULT_SETTINGS).replace(**override)
