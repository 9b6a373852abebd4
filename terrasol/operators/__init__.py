"""DataFrame -> DataFrame operators, keyed by entity (site, device, patient, request, camera)."""
