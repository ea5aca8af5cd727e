"""Category lists and column prefixes used by the facility breakdowns."""

from __future__ import annotations

# Declared breakdown values per dimension, with the column prefix each gets
# in the wide facility profile.  These are the 27 declared category columns:
# five age groups, five severity labels, five mortality risks, three genders
# and nine primary payers.
AGE_GROUPS = ["0 to 17", "18 to 29", "30 to 49", "50 to 69", "70 or Older"]
SEVERITY_LABELS = ["0 - nan", "1 - Minor", "2 - Moderate", "3 - Major", "4 - Extreme"]
MORTALITY_RISKS = ["Minor", "Moderate", "Major", "Extreme", "Unknown"]
GENDERS = ["F", "M", "U"]
PAYERS = [
    "Blue Cross/Blue Shield",
    "Department of Corrections",
    "Federal/State/Local/VA",
    "Managed Care, Unspecified",
    "Medicaid",
    "Medicare",
    "Miscellaneous/Other",
    "Private Health Insurance",
    "Self-Pay",
]

# dimension name -> (source column of the prepared rows, declared values, wide-column prefix)
BREAKDOWNS = {
    "age_group": ("age_group", AGE_GROUPS, "year: "),
    "severity": ("apr_severity_of_illness_code_with_description", SEVERITY_LABELS, "APR severity: "),
    "mortality_risk": ("apr_risk_of_mortality", MORTALITY_RISKS, "mortality risk: "),
    "gender": ("gender", GENDERS, "gender: "),
    "payer": ("source_of_payment_1", PAYERS, "ins: "),
}

# Admission weekdays, Sunday first.
WEEKDAYS = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]

# Specialties compared in the drug-count box plot.
BOX_SPECIALTIES = ["Cardiology", "Internal Medicine", "Psychiatry & Neurology"]
