"""Readers for the FHIR store tables and the files around it."""
