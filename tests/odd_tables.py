"""Small synthetic test tables in which nearly every row covers an edge case."""

import json
import random
from datetime import UTC, datetime

from lipomix.schemas import (
    DESCRIPTORS,
    LIPID_NUMERIC_COLUMNS,
    LIPID_PROPERTIES,
    SHEET_COLUMNS,
)

LARGE_ID = 2**40


def make_formulation(row_id, lipids, api="Alpha", api_qty=1.0, ee=50.0, **extra_fields):
    row = {"id": row_id, "api": api, "api_qty": api_qty, "ee_mean": ee, **extra_fields}
    for slot, (name, qty) in enumerate(lipids, start=1):
        row |= {f"lipid_{slot}": name, f"lipid_{slot}_qty": qty}
    return row


def make_descriptors(seed, **overrides):
    rng = random.Random(seed)
    values = {name: round(rng.uniform(0, 40), 2) for name in DESCRIPTORS}
    return values | {"formal_charge": 0.1} | overrides


def api(row_id, name, smiles=None, **overrides):
    return {
        "row_id": row_id,
        "api": name,
        "smiles": smiles,
        **make_descriptors(row_id, **overrides),
    }


def lipid(row_id, name, **overrides):
    rng = random.Random(row_id)
    values = {prop: rng.randint(0, 1) for prop in LIPID_PROPERTIES}
    values |= {prop: round(rng.uniform(0, 20), 2) for prop in LIPID_NUMERIC_COLUMNS}
    return {"row_id": row_id, "lipid_name": name, **values, **overrides}


def make_sheet_row(row_id, ee_pct=None, sheet_id=1, day=1, **overrides):
    saved_at = datetime(2025, 3, day, 23, 59, 59, 999_999, tzinfo=UTC)
    raw_cells = {
        "l_1": "DPPC",
        "qty": "10",
        "drug": "Alpha",
        "ee_pct": ee_pct,
    } | overrides
    return {"row_id": row_id, "sheet_id": sheet_id, "saved_at": saved_at, **raw_cells}


def make_candidate(
    candidate_id, round_id, lipid_weights, preds, api="Alpha", ratio=0.1, measured=None
):
    return {
        "candidate_id": candidate_id,
        "round_id": round_id,
        "api": api,
        "api_ratio": ratio,
        "lipids": [{"lipid": name, "weight": weight} for name, weight in lipid_weights],
        "member_preds": preds,
        "measured_ee": measured,
    }


def make_trial(
    trial_id, study_id, trial_no, objective, lipid_names=None, **extra_fields
):
    keys = {
        "trial_id": trial_id,
        "study_id": study_id,
        "trial_no": trial_no,
        "api": "Alpha",
    }
    values = {
        "n_lipids": trial_id % 3 + 1,
        "objective": objective,
        "lipid_names": lipid_names,
    }
    return keys | values | extra_fields


def run(run_id, created_at, ee, api_name="Alpha", comment="ok", best=None, params=None):
    return {
        "id": run_id,
        "created_at": created_at,
        "api_name": api_name,
        "comment_text": comment,
        "best_predicted_ee": ee,
        "training_mae": 1.23456,
        "best_formulation": json.dumps(best) if isinstance(best, dict) else best,
        "model_params": json.dumps(params) if isinstance(params, dict) else params,
    }


def _make_registry_rows(entries):
    return [
        {
            "entry_id": entry_id,
            "search_name": name,
            "smiles": smiles,
            "descriptors": descriptors,
        }
        for entry_id, (name, smiles, descriptors) in enumerate(entries, start=1)
    ]


_RAW_MEASUREMENTS = [
    "92.4 ± 1.1",
    "70 +/- 5",
    "70-75",
    "87,5 ± 2",
    "10±2±3",
    "-5",
    "95%",
    "12.5.3 ± 1",
    "1 ± .",
    " 61.5 ",
    "5 ± 1",
    "nan",
    "5d",
    "1e2",
    "1e999",
    "1e-2",
    "",
    "٣",
    "7\n",
    None,
]
_EDGE_CASE_SMILES = [
    "C1CC1",
    "C1CC",
    "C(C",
    "C)C(",
    "[2H]O[H]",
    "[Zn+2].[Cl-].[O-]",
    "C%10CC%10",
    "C%1CC1",
    "[C@@@H]",
    "N[C@@H](C)[C@H](Cl)Br",
    "c1cc[nH]c1",
    "[Ca++]",
    "[Hg][Co]C",
    "C?",
    "C\n",
    "[13CH2]Sc1ccc1",
    " ",
]

EDGE_CASE_TABLES = {
    "formulations": [
        make_formulation(LARGE_ID, [("DPPC", 80.0)], api_qty=20.0, ee=75.0, ee_std=2.0),
        make_formulation(2, [("Chol", 10.0), ("DPPC", -2.0)], api_qty=2.0, ee=104.0),
        make_formulation(3, [("DPPC", 30.0), ("DPPC", 10.0)], api_qty=3.0, ee=75.0),
        make_formulation(
            4, [("DPPC", None), ("Chol", 5.0), ("18:1 X.(a)", 1.0)], api_qty=None
        ),
        make_formulation(
            5, [("DPPC", 0.0), ("CHEMS", None)], api="Beta", api_qty=10.0, ee=-3.0
        ),
        make_formulation(6, [(None, 4.0), (None, None), ("DOPE", 6.0)], api="Twice"),
        make_formulation(7, [("Unlisted", 5.0), ("dppc", -5.0)], api=None),
        make_formulation(8, [], api=None, api_qty=None, ee=None),
        make_formulation(9, [("Only unlabelled", 1.0)], api="Never measured", ee=None),
        make_formulation(10, [("Egg PC", 1.0), ("DOTAP", 1.0)], api=" Gamma\u2013a "),
        make_formulation(
            11, [("Zero", 2.0), ("DOPE", 2.0), ("Zero", 1.0)], api="Gamma-a", doi="x"
        ),
        make_formulation(12, [], api="\U0001d400"),
        make_formulation(
            13, [("DOPE", 1.0), ("DOTAP", 3.0), ("Egg PC", 2.0)], api="Ａ"
        ),
    ],
    "api_properties": [
        api(7, "Alpha", "CCO"),
        api(3, "Beta", logp=None, molecular_weight=None),
        api(4, "Twice", tpsa=None),
        api(9, "Twice", "CCN"),
        api(LARGE_ID, "Gamma-a", "", complexity=None),
        api(11, "Unused", "C1CC"),
        api(12, "Synonymous"),
        api(13, "Never measured", "c1ccccc1"),
    ],
    "lipid_properties": [
        lipid(5, "DPPC", logp=1.5),
        lipid(9, "DPPC"),
        lipid(2, "Chol", hbond_donor_count=None),
        lipid(3, "DOPE", logp=None),
        lipid(4, "Zero", logp=-1e-6),
        lipid(6, "Egg PC"),
        lipid(7, "DOTAP"),
        lipid(8, "CHEMS"),
    ],
    "formulation_sheet": [
        *[
            make_sheet_row(10 + i, text, day=1 + i % 3)
            for i, text in enumerate(_RAW_MEASUREMENTS)
        ],
        *[
            make_sheet_row(
                LARGE_ID, "50", 2, drug=None, unnamed_8=" New\u2011api ", qty_1="87,5"
            )
        ]
        * 3,
        make_sheet_row(
            1, "1", 2, drug="Twice", unnamed_8="Ignored", l_2="Chol", qty_1="+.5"
        ),
        make_sheet_row(2, "2", 2, drug="  ", qty="0x10", qty_of_drug="1_000"),
        make_sheet_row(3, "3", 3, day=9, l_1=None),
        make_sheet_row(4, "4", 3, day=9, drug=None),
        make_sheet_row(5, sheet_id=3, day=9, **dict.fromkeys(SHEET_COLUMNS)),
    ],
    "lipid_sheet": [
        {
            "row_id": 1,
            "lipid_name": "A",
            "molecular_weight": "1144,4",
            "lipid_class": "Sterol",
        },
        {
            "row_id": 2,
            "lipid_name": " A",
            "molecular_weight": "n/a",
            "lipid_class": "sterol",
        },
        {
            "row_id": 3,
            "lipid_name": "B",
            "molecular_weight": "1,234.5",
            "logp": "\t-1,5E1 ",
        },
        {"row_id": 4, "lipid_name": "C", "logp": "1", "is_mixture": 1},
        {"row_id": 5, "molecular_weight": "5"},
        {"row_id": 6},
    ],
    "api_requests": [
        {
            "request_id": 1,
            "api_name": "Synonymous ",
            "synonyms": [None, "Hollow", "Second", "Alpha"],
        },
        {"request_id": 2, "api_name": "Synonymous", "synonyms": ["Alpha"]},
        {"request_id": 3, "api_name": "Alpha", "synonyms": ["Second"]},
        {"request_id": 4, "api_name": " Beta", "synonyms": []},
        {"request_id": 5, "api_name": "a   b\u2014c"},
        {"request_id": 6, "api_name": "alpha"},
    ],
    "compound_registry": _make_registry_rows(
        [
            ("Alpha", None, make_descriptors(1)),
            ("Alpha", "CCO", dict.fromkeys(DESCRIPTORS)),
            ("Alpha", "CCO", make_descriptors(2, logp=None)),
            ("Hollow", "", make_descriptors(3)),
            ("Second", "CCN", None),
            ("Second", "CCC", make_descriptors(7)),
            *[("Structure", smiles, None) for smiles in _EDGE_CASE_SMILES],
        ]
    ),
    "api_backup_sheet": [
        {"row_id": 9, "api_name": "Beta ", "logp": "1,5", "tpsa": "n/a"},
        {"row_id": 2, "api_name": "Beta", "logp": "7", "molecular_weight": "100"},
        {"row_id": 3, "api_name": "Alpha", "logp": "7"},
        {"row_id": 4, "api_name": "Twice"},
        {"row_id": 5, "api_name": "a    b-c", "logp": "2"},
        {"row_id": 6, "logp": "3"},
    ],
    "candidate_pool": [
        make_candidate(1, 1, [("DPPC", 1.0)], [0.2, 0.8], ratio=0.25, measured=3.0),
        make_candidate(2, 1, [("Chol", 0.96), ("DPPC", 0.04)], [10.0], measured=9.0),
        make_candidate(3, 1, [("Chol", 0.96), ("DPPC", 0.04)], [10.0]),
        make_candidate(
            4, 1, [("Zero", 0.006), ("DOPE", 0.01), ("Zero", 0.006)], [99.0, None, 7.0]
        ),
        make_candidate(
            5, 1, [("Strange", 0.0625), ("B", 0.95)], [0.1, 0.1, 0.1], ratio=0.0625
        ),
        make_candidate(6, 1, [("DOTAP", 0.05), ("DOPE", 0.95)], None, measured=1.0),
        make_candidate(
            7, 1, [("DOTAP", 0.3), ("Egg PC", 0.3)], [1.0, 2.0, 6.0], api="Twice"
        ),
        make_candidate(8, 2, [("DPPC", 0.005)], [], api="Stranger"),
        make_candidate(9, 2, [("DPPC", 0.5), ("DPPC", 0.5)], [None]),
        make_candidate(
            LARGE_ID, 3, [("CHEMS", 1.0)], [2.675], api="Beta", measured=2.0
        ),
    ],
    "search_trials": [
        make_trial(1, 1, 5, 7.0, ["Chol", "X", "DPPC"], u1=0.5, u2=0.25),
        make_trial(
            2,
            1,
            2,
            7.0,
            ["Y", "X"],
            u1=0.25,
            finished_at=datetime(2025, 1, 2, tzinfo=UTC),
        ),
        make_trial(3, 1, 3, 0.0, ["X", "X"]),
        make_trial(4, 1, 4, 3.0, ["X", "Y", "Z"], u1=0.5),
        make_trial(5, 2, 0, None, []),
        make_trial(6, 3, 0, -1e6, ["A", "B", "C", "D"], u1=0.5, u2=0.5),
        make_trial(7, 3, 1, None, ["X"]),
        make_trial(8, 4, 0, 1.0, points=[{"pc1": 0.5, "pc2": 0.0, "pc3": -1.0}] * 7),
        make_trial(9, 4, 1, -2.0, points=[]),
    ],
    "run_records": [
        run(
            1,
            "2025-01-02 00:00:00",
            2.0625,
            comment=" padded\n",
            best={
                "n_lipids": 2,
                "lipid_0": " lipid_DPPC_fraction",
                "w_0": 0.0125,
                "w_1": "0.5",
            },
            params={
                "training_model_params": {
                    "max_depth": "3",
                    "subsample": 1,
                    "n_estimators": 9,
                }
            },
        ),
        run(
            2,
            "2025-01-02 00:00:00",
            None,
            best={"n_lipids": True, "lipid_1": "lipid_fraction"},
        ),
        run(3, "2025-02-30 00:00:00", 2.0625, best='{"n_lipids": 2, "api_ratio'),
        run(
            4,
            "2025-1-02 00:00:00",
            4.0,
            "Beta",
            best='{"n_lipids": 1} more',
            params="{",
        ),
        run(5, "2024-03-31 02:30:00", None, "Beta", comment=" ", best="[]"),
        run(6, "2025-01-02 24:00:00", None, None, comment=None),
        run(7, "2025-01-02T00:00:00", None, best=""),
        run(8, "2023-12-31 23:59:59", 1.0, best={"api_ratio": 5e-4, "w_2": None}),
        run(9, "2025-06-01 12:00:00", 0.5),
    ],
    "snapshot_meta": [
        {"id": 1, "version_tag": "v999", "snapshot_date": "2025-12-31"},
        {"id": 2, "version_tag": "v1000", "snapshot_date": "2025-12-31"},
        {"id": 3, "version_tag": "v01000", "snapshot_date": "2025-12-31"},
        {"id": 4, "version_tag": "v2000\n", "snapshot_date": "2025-12-31"},
        {"id": 5, "version_tag": "v1234567890", "snapshot_date": "2025-12-31"},
        {"id": 6, "version_tag": "v5000"},
        {"id": 7, "snapshot_date": "2026-01-01"},
        {"id": LARGE_ID, "version_tag": "v7000", "snapshot_date": "2024-01-01"},
    ],
}
