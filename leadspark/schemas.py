"""Column lists, status values and the CSV header shared by the jobs."""

from __future__ import annotations

# Text columns of an organization row, in CSV order.
ORG_TEXT_COLUMNS = [
    "agency", "website", "domain", "country", "email", "email_source_page", "source_url",
    "profile_url", "status", "notes",
]
ORG_COLUMNS = ["seq", *ORG_TEXT_COLUMNS]
LEDGER_COLUMNS = ["pos", *ORG_TEXT_COLUMNS]

# Header of exported CSV files, matching ORG_TEXT_COLUMNS.
CSV_HEADER = [
    "Agency", "Website", "Domain", "Country", "Email", "Email_Source_Page", "Source_URL",
    "Clutch_Profile", "Status", "Notes",
]

NEW = "New"
EMAIL_FOUND = "Email_Found"
NO_EMAIL = "No_Email"
WEBSITE_UNREACHABLE = "Website_Unreachable"
TIMEOUT = "Timeout"
DUPLICATE = "Duplicate"
SKIPPED = "Skipped"
STATUSES = [NEW, EMAIL_FOUND, NO_EMAIL, WEBSITE_UNREACHABLE, TIMEOUT, DUPLICATE, SKIPPED]
# Outcomes that end the work on a domain; New and Duplicate rows are still open.
FINAL_STATUSES = [EMAIL_FOUND, NO_EMAIL, WEBSITE_UNREACHABLE, TIMEOUT, SKIPPED]

DUPLICATE_NOTE = "Duplicate registrable domain"
