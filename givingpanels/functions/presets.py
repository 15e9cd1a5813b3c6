"""Study constants: occupation patterns, party codes, survey flags and labels."""

# Occupation patterns that mark a physician (regular expressions, matched
# as substrings of the trimmed lower-case occupation; only the bare words
# "physician" and "surgeon" carry word boundaries).
PHYSICIAN_INCLUDE = [
    r"\bphysician\b", "medical doctor", "doctor of medicine", r"\bsurgeon\b",
    "anesthesiolog", "psychiatrist", "pediatrician", "radiologist", "cardiolog",
    "dermatolog", "neurolog", "ophthalmolog", "urologist", "hospitalist",
    "neurosurgeon", "oncolog", "internist", "family physician", "family medicine",
    "emergency physician", "obstetrician", "gynecolog", r"orthop(?:ae)?dic surgeon",
    "otolaryngolog", "gastroenterolog", "nephrolog", "pulmonolog", "endocrinolog",
    "pathologist",
]

# Allied and look-alike occupations that are never physicians.
PHYSICIAN_EXCLUDE = [
    "assistant", "optometr", "chiropract", "dentist", "physical therapist",
    "physicist", "speech patholog", "podiatr", "acupuncture", "veterinary",
    "nurse anesthet", "pathologist assistant", "physician assistant",
]

# Raw party codes (after trim and lower-case) of the two major parties.
DEMOCRAT_CODES = ["100", "democrat", "democratic", "dem", "d"]
REPUBLICAN_CODES = ["200", "republican", "rep", "gop", "r"]

# States whose ZIP codes start with 0, so an 8-digit ZIP+4 there lost its
# leading zero.
ZERO_LED_ZIP_STATES = ["CT", "MA", "ME", "NH", "NJ", "PR", "RI", "VT"]

# 1990 Census industry codes of health care (offices of physicians, dentists,
# chiropractors, optometrists, other practitioners, hospitals, nursing
# facilities, other health services).
HEALTHCARE_INDUSTRY_1990 = [812, 820, 821, 822, 830, 831, 832, 840]

# Occupation codes of practising physicians, by their first digits.
PHYSICIAN_SOC = ["29106", "29121", "29122", "29124"]

# Ideology tail threshold: |score| > KAPPA is a tail.
KAPPA = 0.75
# Smallest county cell kept in the polarization panel.
MIN_DONORS = 5
# The first cycle after the coverage reform, and the event study's reference.
EVENT_YEAR = 2010
EVENT_REF = -2
EVENT_K_MIN = -8
INCUMBENT_CUTOFFS = (2008, 1996)

# Labels of the descriptive tables, in display order.
DONOR_TABLE_ROWS = [
    ("Partisan tilt", "tilt", 3),
    ("Republican share", "republican_share", 3),
    ("Total donations (USD)", "total_amount", 0),
    ("CF-weighted ideology", "cf_ideology", 3),
    ("Contributor CFscore", "contributor_cfscore", 3),
]
COUNTY_TABLE_ROWS = [
    ("SD of partisan tilt", "sd_tilt", 3),
    ("SD of CF-weighted ideology", "sd_cf_ideology", 3),
    ("Two-pole polarization (CF)", "polarization_cf", 3),
    ("Two-pole polarization (tilt)", "polarization_tilt", 3),
    ("Pre-ACA uninsured rate ($E_c$)", "pre_uninsured_rate", 3),
    ("Incumbent donors per cell", "n_donors", 0),
]

# Event-study outcomes and their figure labels.
EVENT_OUTCOMES = [
    ("sd_tilt", "SD of partisan tilt"),
    ("sd_cf_ideology", "SD of CF-weighted ideology"),
    ("polarization_cf", "Two-pole polarization (CF)"),
    ("polarization_tilt", "Two-pole polarization (tilt)"),
]

# Survey covariates of the county models and the summary table labels.
SURVEY_COVARIATES = [
    "share_18_25", "share_26_55", "pct_lt_hs", "pct_hs", "pct_black", "pct_white",
    "pct_poverty", "pct_in_healthcare_industry",
]
SURVEY_OUTCOMES = ["uninsured_rate", "restricted_exposure_rate"]
SURVEY_SUMMARY_ROWS = [
    ("% 18-25", "share_18_25"), ("% 26-55", "share_26_55"), ("% < HS", "pct_lt_hs"),
    ("% HS", "pct_hs"), ("% Black", "pct_black"), ("% White", "pct_white"),
    ("% Poverty", "pct_poverty"), ("% Healthcare Industry", "pct_in_healthcare_industry"),
    ("Uninsured Rate", "uninsured_rate"), ("Restricted Exposure Rate", "restricted_exposure_rate"),
]
