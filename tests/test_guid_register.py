"""Repeated guids across loads are all found, and few stored guids are read for it."""

from __future__ import annotations

from gbhours.sources.guids import GuidRegister


def test_small_loads_read_few_stored_guids(spark, tmp_path):
    def load(*numbers):
        return spark.createDataFrame([(f"guid-{k}" if k is not None else None, k) for k in numbers], "guid string, part int")

    register = GuidRegister(spark, str(tmp_path), blocks=64)
    register.add(load(*range(20_000), None, 5), "first")
    register.add(load(*range(19_990, 20_100)), "second")
    later = load(7, 7, 19_995, 20_050, None, *range(30_000, 30_500))
    found = sorted(map(tuple, register.repeats(later).collect()))
    assert found == [("guid-19995", "first"), ("guid-19995", "second"), ("guid-20050", "second"), ("guid-7", "first")]
    possible = register.possible_repeats(later)
    assert possible.count() < 20
    assert register.stored_guids(possible).count() < 10_000  # whole parts are left out, and these are all rows of the others
    assert register.repeats(load(*range(40_000, 40_003), None)).count() == 0
    assert register.repeats(load()).count() == 0
