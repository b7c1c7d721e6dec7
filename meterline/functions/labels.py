"""Code dictionaries of the trip records.

The label texts are part of the published output, so they are kept exactly as
the downstream reports expect them (French where the reports are French).
"""

# Staging labels of VendorID, and the label for any other value or NULL.
VENDOR_LABELS = {
    1: "Creative Mobile Technologies",
    2: "Curb Mobility",
    6: "Myle Technologies",
    7: "Helix",
}
VENDOR_DEFAULT = "Autre/Inconnu"

# Staging labels of RatecodeID, and the label for any other value or NULL.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}
RATE_CODE_DEFAULT = "Inconnu"

# Staging labels of payment_type, and the label for any other value or NULL.
PAYMENT_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_DEFAULT = "Autre"

# Labels the raw-data profile prints beside each value; anything else is "?".
PROFILE_LABELS = {
    "payment_type": {
        0: "Flex Fare", 1: "Carte bancaire", 2: "Espèces", 3: "Sans frais",
        4: "Litige", 5: "Inconnu", 6: "Trajet annulé",
    },
    "RatecodeID": {
        1: "Standard", 2: "JFK", 3: "Newark", 4: "Nassau/Westchester",
        5: "Négocié", 6: "Trajet groupé", 99: "Null/inconnu",
    },
    "VendorID": {
        1: "Creative Mobile", 2: "Curb Mobility", 6: "Myle Technologies", 7: "Helix",
    },
    "store_and_fwd_flag": {},
}
PROFILE_DEFAULT = "?"

# Accepted code lists checked on cleaned trips.
ACCEPTED_PAYMENT_TYPES = [0, 1, 2, 3, 4, 5, 6]
ACCEPTED_RATE_CODES = [1, 2, 3, 4, 5, 6, 99]
ACCEPTED_VENDORS = [1, 2, 6, 7]

# Accepted service_zone values of the zone mart.
ACCEPTED_SERVICE_ZONES = ["Yellow Zone", "Boro Zone", "Airports", "EWR", "N/A", "Unknown"]

# Borough values that mean "unknown zone" in the lookup.
UNKNOWN_BOROUGHS = ["Unknown", "N/A"]
