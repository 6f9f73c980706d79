"""Record linkage by person, household and episode of care."""
