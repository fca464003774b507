"""Business defaults and job configuration classes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

# Used when a part's actual lead time is not yet known.
DEFAULT_LEAD_TIME_DAYS = 7

# Upper bounds of ABC classes A and B, as cumulative revenue percentages.
CLASS_LIMITS = (80, 95)

# Maps each service level (percent) to the z-score that planners use for it.
SERVICE_LEVELS = {90: 1.28, 95: 1.65, 99: 2.33}

ISO_DATE = "yyyy-MM-dd"

# Mappings from the legacy point-of-sale system's CSV headers to canonical column names.
PART_HEADERS = {
    "CODIGO": "part_code",
    "DESCRICAO": "description",
    "CATEGORIA": "category",
    "FORNECEDOR": "supplier",
    "CUSTO": "cost_text",
}
SALE_HEADERS = {
    "CODIGO_PECA": "part_code",
    "DATA": "date_text",
    "QUANTIDADE": "quantity_text",
    "VALOR_UNIT": "price_text",
    "NUM_OS": "order_ref",
}


@dataclass(frozen=True)
class PolicySettings:
    """Analysis window, service level and ABC class thresholds for the inventory policy.

    The window starts `window_days` before `as_of`, inclusive. It has no upper bound unless `until`
    is set, so future-dated sales are included.
    """

    as_of: date = field(default_factory=date.today)
    window_days: int = 365
    z: float = SERVICE_LEVELS[95]
    class_limits: tuple[float, float] = CLASS_LIMITS
    until: date | None = None

    def __post_init__(self) -> None:
        if self.window_days < 0:
            raise ValueError(
                f"window_days must not be negative, got {self.window_days}"
            )
        a_limit, b_limit = self.class_limits
        if not 0 <= a_limit <= b_limit <= 100:
            raise ValueError(
                f"class_limits must rise from 0 to 100, got {self.class_limits}"
            )

    @property
    def window_start(self) -> date:
        return self.as_of - timedelta(days=self.window_days)


@dataclass(frozen=True)
class ExtractLayout:
    """File names, column mappings and date formats of the legacy system's extracts.

    Each file name may also be a folder of CSV files, whose column order may differ. `part_columns`
    may map a header to `lead_time_text` as well. `csv_options` may set `sep` and `encoding`.
    """

    parts_file: str = "PECAS.csv"
    sales_file: str = "VENDAS.csv"
    part_columns: Mapping[str, str] = field(default_factory=PART_HEADERS.copy)
    sale_columns: Mapping[str, str] = field(default_factory=SALE_HEADERS.copy)
    date_formats: Sequence[str] = (ISO_DATE,)
    csv_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.csv_options.keys() <= {"sep", "encoding"}:
            raise ValueError(
                f"csv_options may set sep and encoding, got {dict(self.csv_options)}"
            )

    @property
    def sep(self) -> str:
        return self.csv_options.get("sep", ",")
