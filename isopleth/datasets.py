"""Forecast dataset definitions: source key prefixes in the lake and target tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Schema of the forecast tables. Dates are YYYYMMDD integers and times are HHMM integers.
FORECAST_COLUMNS = {
    "datadate": "int",
    "validitydate": "int",
    "fcmonth": "int",
    "steprange": "string",
    "message": "int",
    "latitude": "double",
    "longitude": "double",
    "value": "double",
    "units": "string",
    "perturbationnumber": "int",
    "region": "string",
    "source_uri": "string",
    "db_path": "string",
    "datatime": "int",
    "validitytime": "int",
}
LINEAGE_COLUMNS = ("region", "source_uri", "db_path")
LEDGER_COLUMNS = {"db_path": "string", "checksum": "string"}

# Key prefixes in the lake. Hourly files are of type pf (perturbed members) or cf (the control run).
HOURLY_PREFIX_FORMAT = (
    "met/source=opendata/model=ens1/resolution=0p25/stream=enfo/type=%s/param=2t"
)
CONTROL_PREFIX = HOURLY_PREFIX_FORMAT % "cf"
SEASONAL_PREFIX = "met/source=archive/system=51/product=seasonal-monthly-mean/param=2t"


@dataclass(frozen=True)
class Dataset:
    """The files under one key prefix. Create an instance to load another forecast type, model or parameter.

    A ``monthly`` dataset stores no time of day, and parses each file's lead month from its key. Values are labelled
    with ``unit`` and never converted. The table contains the decoded ``columns`` (all by default), renamed according
    to ``renames``, and always includes the lineage columns.
    """

    name: str
    prefix: str
    monthly: bool = False
    unit: str = "K"
    columns: Sequence[str] | None = field(default=None, hash=False)
    renames: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if "/param=" not in f"/{self.prefix}" or self.prefix.endswith("/"):
            # The region is inserted after the param segment. Without it, regions would overwrite each other's rows.
            raise ValueError(
                f"A prefix needs a param=<name> segment and no final slash: {self.prefix!r}."
            )
        decoded_columns = (
            FORECAST_COLUMNS.keys()
            - LINEAGE_COLUMNS
            - (set() if self.monthly else {"fcmonth"})
        )
        if unknown := sorted({*(self.columns or ()), *self.renames} - decoded_columns):
            raise ValueError(
                f"Decoding gives no such columns as {unknown}; choose from {sorted(decoded_columns)}."
            )
        names = [name.lower() for name in self.stored_names.values()]
        if len(set(names)) < len(names):
            raise ValueError(
                f"The renames give two columns of {self.name!r} the same name."
            )

    @property
    def stored_names(self) -> dict[str, str]:
        """Mapping from each selected column to its name in the table. Renaming a column also selects it."""
        selected = {
            *(FORECAST_COLUMNS if self.columns is None else self.columns),
            *self.renames,
            *LINEAGE_COLUMNS,
        }
        return {
            name: self.renames.get(name, name)
            for name in FORECAST_COLUMNS
            if name in selected
        }

    @property
    def layout(self) -> dict[str, str]:
        """The table schema, as a mapping from column name to type."""
        return {
            stored_name: FORECAST_COLUMNS[name]
            for name, stored_name in self.stored_names.items()
        }

    @property
    def table(self) -> str:
        return f"{self.name}_forecasts"

    @property
    def ledger(self) -> str:
        return f"{self.name}_ledger"

    @property
    def quarantine(self) -> str:
        return f"{self.name}_quarantine"


HOURLY = Dataset("hourly", HOURLY_PREFIX_FORMAT % "pf")
SEASONAL = Dataset("seasonal", SEASONAL_PREFIX, monthly=True)
DATASETS = {dataset.name: dataset for dataset in (HOURLY, SEASONAL)}


def find_dataset(dataset: str | Dataset) -> Dataset:
    """Look up a dataset by name. A ``Dataset`` instance is returned unchanged."""
    if isinstance(dataset, Dataset):
        return dataset
    if dataset not in DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset!r}; choose from {', '.join(DATASETS)}."
        )
    return DATASETS[dataset]
