"""Columns and schemas of the laboratory's tables and sheets."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A mixture holds up to three lipids, each in a numbered slot.
LIPID_SLOTS = (1, 2, 3)
LIPID_COLUMNS = tuple(f"lipid_{slot}" for slot in LIPID_SLOTS)
QUANTITY_COLUMNS = tuple(f"lipid_{slot}_qty" for slot in LIPID_SLOTS)

# Molecular descriptors of an API. Core descriptors are model inputs and can be entered manually.
CORE_DESCRIPTORS = (
    "molecular_weight",
    "logp",
    "rotatable_bond_count",
    "hbond_acceptor_count",
    "hbond_donor_count",
    "heavy_atom_count",
    "tpsa",
    "complexity",
    "defined_atom_stereocenter_count",
    "defined_bond_stereocenter_count",
    "number_of_rings",
)
DESCRIPTORS = (
    *CORE_DESCRIPTORS,
    "aromatic_ring_count",
    "saturated_ring_count",
    "fraction_csp3",
    "heteroatom_count",
    "formal_charge",
    "atom_count",
    "amide_bond_count",
)

# Lipid properties: numeric values, flags entered in the sheet, and flags derived from the class.
LIPID_NUMERIC_COLUMNS = (
    "molecular_weight",
    "rotatable_bond_count",
    "hbond_acceptor_count",
    "hbond_donor_count",
    "logp",
    "tpsa",
    "formal_charge",
    "number_of_tails",
    "tail_length_mean",
    "tail_length_max",
    "avg_double_bonds_per_tail",
)
LIPID_SHEET_FLAGS = ("is_mixture", "is_zwitterionic", "is_cationic", "is_anionic")
LIPID_CLASS_FLAGS = {"is_phospholipid": "Phospholipid", "is_sterol": "Sterol"}
LIPID_PROPERTIES = (*LIPID_NUMERIC_COLUMNS, *LIPID_SHEET_FLAGS, *LIPID_CLASS_FLAGS)

# Manually entered columns of a lab sheet, named after its headers.
SHEET_COLUMNS = (
    "sr_no",
    "l_1",
    "qty",
    "l_2",
    "qty_1",
    "l_3",
    "qty_2",
    "drug",
    "unnamed_8",
    "qty_of_drug",
    "ee_pct",
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _fields_of_type(names: Iterable[str], data_type: DataType) -> dict[str, DataType]:
    return dict.fromkeys(names, data_type)


FORMULATIONS_SCHEMA = _schema(
    id=_LONG,
    lipid_1=_TEXT,
    lipid_1_qty=_DOUBLE,
    lipid_2=_TEXT,
    lipid_2_qty=_DOUBLE,
    lipid_3=_TEXT,
    lipid_3_qty=_DOUBLE,
    api=_TEXT,
    api_qty=_DOUBLE,
    ee_mean=_DOUBLE,
    ee_std=_DOUBLE,
    doi=_TEXT,
)
FORMULATION_SHEET_SCHEMA = _schema(
    row_id=_LONG,
    sheet_id=_LONG,
    saved_at=TimestampType(),
    **_fields_of_type(SHEET_COLUMNS, _TEXT),
)
LIPID_CATALOGUE_SCHEMA = _schema(
    row_id=_LONG,
    lipid_name=_TEXT,
    **_fields_of_type(LIPID_NUMERIC_COLUMNS, _DOUBLE),
    **_fields_of_type([*LIPID_SHEET_FLAGS, *LIPID_CLASS_FLAGS], _INT),
)
LIPID_SHEET_SCHEMA = _schema(
    row_id=_LONG,
    **_fields_of_type(
        ["lipid_name", "full_name", "lipid_class", *LIPID_NUMERIC_COLUMNS], _TEXT
    ),
    **_fields_of_type(LIPID_SHEET_FLAGS, _INT),
)
API_CATALOGUE_SCHEMA = _schema(
    row_id=_LONG,
    **_fields_of_type(["api", "descriptor_source", "smiles", "smiles_source"], _TEXT),
    **_fields_of_type(DESCRIPTORS, _DOUBLE),
)
API_REQUESTS_SCHEMA = _schema(
    request_id=_LONG, api_name=_TEXT, synonyms=ArrayType(_TEXT)
)
COMPOUND_REGISTRY_SCHEMA = _schema(
    entry_id=_LONG,
    search_name=_TEXT,
    smiles=_TEXT,
    descriptors=_schema(**_fields_of_type(DESCRIPTORS, _DOUBLE)),
)
API_BACKUP_SHEET_SCHEMA = _schema(
    row_id=_LONG, **_fields_of_type(["api_name", *CORE_DESCRIPTORS], _TEXT)
)
CANDIDATE_POOL_SCHEMA = _schema(
    candidate_id=_LONG,
    round_id=_LONG,
    api=_TEXT,
    api_ratio=_DOUBLE,
    lipids=ArrayType(_schema(lipid=_TEXT, weight=_DOUBLE)),
    member_preds=ArrayType(_DOUBLE),
    measured_ee=_DOUBLE,
)
SEARCH_TRIALS_SCHEMA = _schema(
    trial_id=_LONG,
    study_id=_LONG,
    trial_no=_INT,
    api=_TEXT,
    finished_at=TimestampType(),
    n_lipids=_INT,
    lipid_names=ArrayType(_TEXT),
    points=ArrayType(_schema(pc1=_DOUBLE, pc2=_DOUBLE, pc3=_DOUBLE)),
    **_fields_of_type(["u1", "u2", "api_ratio", "objective"], _DOUBLE),
)
RUN_RECORDS_SCHEMA = _schema(
    id=_LONG,
    **_fields_of_type(["created_at", "api_name", "comment_text"], _TEXT),
    **_fields_of_type(["best_predicted_ee", "training_mae", "training_r2"], _DOUBLE),
    **_fields_of_type(["best_formulation", "model_params"], _TEXT),
)
MANIFEST_SCHEMA = _schema(
    id=_LONG,
    **_fields_of_type(["version_tag", "snapshot_date", "comment_text"], _TEXT),
    n_formulations=_LONG,
)

TABLE_SCHEMAS = {
    "formulations": FORMULATIONS_SCHEMA,
    "formulation_sheet": FORMULATION_SHEET_SCHEMA,
    "lipid_properties": LIPID_CATALOGUE_SCHEMA,
    "lipid_sheet": LIPID_SHEET_SCHEMA,
    "api_properties": API_CATALOGUE_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
    "compound_registry": COMPOUND_REGISTRY_SCHEMA,
    "api_backup_sheet": API_BACKUP_SHEET_SCHEMA,
    "candidate_pool": CANDIDATE_POOL_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
    "run_records": RUN_RECORDS_SCHEMA,
    "snapshot_meta": MANIFEST_SCHEMA,
}
