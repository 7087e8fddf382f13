"""Model codes and their mappings to the reporting template.

Values are case- and whitespace-sensitive. The built-in rules and filter lists are derived from them.
"""

# Name of the global region in the model and in the template, respectively.
WORLD_LABEL = "World"
WORLD = "WLD"

# Reporting years required by the template.
DECADES = tuple(range(2000, 2101, 10))

# Pathway, policy and variant of the baseline that other scenarios are compared against.
BASELINE_SCENARIO = ("SSP2", "REF", "BASE")

# Variables that are also reported in dry matter, and the units that identify dry matter.
DRY_MATTER_CODES = (
    "YILD",
    "YIRF",
    "YIIR",
    "YEXO",
    "food",
    "Feed",
    "OTHU",
    "IMPO",
    "EXPO",
    "Prod",
    "CONS",
    "NETT",
)
DRY_MATTER_VARIABLES = {code: f"{code.upper()}_dm" for code in DRY_MATTER_CODES}
DRY_MATTER_UNITS = {"1000 t dm": "1000 t", "dm t/ha": "t/ha"}

# General indicators keep their codes, except the two gases given as CO2 equivalents.
GENERAL_CODES = (
    "POPT",
    "GDPT",
    "Area",
    "ARRF",
    "ARIR",
    "YILD",
    "YIRF",
    "YIIR",
    "YEXO",
    "Feed",
    "OTHU",
    "IMPO",
    "EXPO",
    "WATR",
    "CALO",
    "CALI",
    "Prod",
    "CONS",
    "NETT",
    "EMIS",
    "ECH4",
    "EN2O",
    "ECO2",
    "CTAX",
    "NBAL",
    "FRTIN",
    "FRTON",
    "FRTIP",
    "FRTOP",
    "PBAL",
    "LYLD",
    "LYXO",
    "YEXO_I",
    "YEXO_R",
    "XPRP",
    "XPRX",
    "ABII",
)
GENERAL_VARIABLES = {code: code for code in GENERAL_CODES} | {
    "ECH4": "ECH4_eq",
    "EN2O": "EN2O_eq",
}
GENERAL_UNITS = {
    "Mln pers": "Million",
    "Bn USD 2005": "bn USD 2005 MER",
    "USD 2000 per ton": "USD/t",
    "1000 ha": "1000 ha",
    "t/ha": "t/ha",
    "1000 t": "1000 t",
    "km3": "km3",
    "kcal/cap/d": "kcal/cap/d",
    "Mt CO2eq/yr": "MtCO2e",
    "USD/tCO2e": "USD/tCO2e",
    "kg protein/ha": "kg prt/ha",
}

# Indicators excluded from the legacy conversion.
NOT_IN_LEGACY = ("ABII",)

# Gas masses. Existing reports divide by 1000 even though the unit labels change from Mt to kt.
GAS_VARIABLES = {"CH4": "ECH4", "N2O": "EN2O"}
GAS_UNITS = {"Mt CH4/yr": "ktCH4", "Mt N2O/yr": "ktN2O"}
GAS_DIVISOR = 1000.0

# Protein per capita.
PROTEIN_SUPPLY_VARIABLES = {"NUTR": "PROTO"}
PROTEIN_INTAKE_VARIABLES = {"NTRI": "PROTI"}
PROTEIN_UNITS = {"gprot/cap/d": "gprt/cap/day"}

# Land cover: classes that are mapped one-to-one, and classes that are aggregated into cropland.
LAND_SOURCE_VARIABLE = "LAND2"
LAND_VARIABLE = "LAND"
TOTAL_LAND_CLASS = "0.TotLand"
NONCROP_LAND_ITEMS = {
    "0.TotLand": "TOT",
    "3.Forest": "FOR",
    "1.2.2.PlantationEnerCrp": "ECP",
    "2.Grassland": "GRS",
    "5.OthLand": "NLD",
    "4.OthNatLand": "ONV",
}
CROPLAND_ITEMS = {
    "1.1.AnnualCrp": "CRP",
    "1.2.1.PlantationFoodCrp": "CRP",
    "1.3.OthCrpLnd": "CRP",
}
REPORTED_LAND_CLASSES = ("CRP", "ECP", "GRS", "FOR", "ONV", "NLD")

# Item code for "all items" in both facts and reports.
TOTAL_ITEM = "TOT"

# Mass totals: rule name -> (reported variable, component variables).
MASS_UNIT = "1000 t"
MASS_TOTALS = {
    "food": ("FOOD", ("food", "WAST")),
    "nitrogen": ("FRTN", ("FRTIN", "FRTON")),
    "phosphorus": ("FRTP", ("FRTIP", "FRTOP")),
}

# Variable and unit of the four headline indicators that summarise a run.
HEADLINE_INDICATORS = {
    "population": ("POPT", "Mln pers"),
    "gdp": ("GDPT", "Bn USD 2005"),
    "carbon_price": ("CTAX", "USD/tCO2e"),
    "emissions": ("EMIS", "Mt CO2eq/yr"),
}

# Subtotals, carbon pools and regions excluded from the template.
DROPPED_ITEMS = (
    "Meat",
    "ALL",
    "CER",
    "SRP",
    "PULP",
    "MEAL",
    "BIOM",
    "LUC",
    "LUCF",
    "LUCC",
    "LUCR",
    "LUCR2",
    "LUCG",
    "LUCE",
    "LUCS",
    "SOC",
    "SOCE",
    "SOCC",
    "SOCG",
    "SOCB",
    "PEAT",
    "IP_Biomass",
    "EW_Biomass",
)
EXCLUDED_REGIONS = ("ROW", "CHE")

# Excluded items and regions that the legacy conversion still reports.
LEGACY_RETAINED_REGIONS = ("LUCR", "LUCR2", "IP_Biomass", "EW_Biomass", "CHE")

# Scenario variants of the comprehensive and soil-carbon studies.
COMPREHENSIVE_SCENARIOS = (
    "BSALL",
    "HPALL",
    "EAALL",
    "BSSOC",
    "HPSOC",
    "EASOC",
    "BSWET",
    "HPWET",
    "EAWET",
)
SOIL_CARBON_SCENARIOS = ("Crop_SOC150", "Grass_SOC150", "Agri_SOC150", "BASE")
