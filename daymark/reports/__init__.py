"""Calendar-based reports, implemented as DataFrame transformations."""
