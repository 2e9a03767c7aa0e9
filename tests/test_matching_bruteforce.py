"""Contract matching equals a plain Python nested loop over random texts (made up for the test)."""

from __future__ import annotations

import random

from resettle.operators.matching import CONTAINS, EQUALS, assign_contracts

WORDS = ["Gen", "GEN", "gen ", "Uno", "UNO  ", "Dos", "S1", "s1", "S1A", "S1B", "B", "", " ", "Ñuble", "ñUBLE", "x_y", "x%y"]


def _norm(s):
    return None if s is None else s.rstrip(" ").lower()


def _expected(facts, contracts, mode):
    out = set()
    for fid, name, block in facts:
        n, b = _norm(name), _norm(block)
        for owner, tender, gen, cblock, alias in contracts:
            if n is None or b is None:
                continue
            g, a, cb = _norm(gen), _norm(alias), _norm(cblock)
            gen_ok = g in n or (a not in (None, "") and a in n)
            block_ok = (cb in b) if mode == CONTAINS else (b == cb)
            if gen_ok and block_ok:
                out.add((fid, owner, tender, gen, cblock))
    return out


def _text(rng):
    if rng.random() < 0.1:
        return None
    return "".join(rng.choice(WORDS) for _ in range(rng.randint(0, 3)))


def test_random_texts_match_like_a_nested_loop(spark):
    rng = random.Random(7)
    contracts = [("O", f"T{i}", rng.choice(["Gen", "Uno", "Ñuble", "Dos ", "x_y"]), rng.choice(["S1", "S1A", "B", "s1 "]),
                  rng.choice([None, "", "  ", "UNO", "gen dos", "%"])) for i in range(12)]
    facts = [(i, _text(rng), _text(rng)) for i in range(400)]
    cdf = spark.createDataFrame(contracts, "owner_code string, tender string, generator string, block string, gen_regulator_alias string")
    fdf = spark.createDataFrame(facts, "fid long, name string, block_text string")
    for mode in (CONTAINS, EQUALS):
        for small in (True, False):
            got = {
                (r["fid"], r["owner_code"], r["tender"], r["generator"], r["block"])
                for r in assign_contracts(fdf, cdf, "name", "block_text", "gen_regulator_alias", mode, small=small).collect()
            }
            assert got == _expected(facts, contracts, mode), (mode, small)
