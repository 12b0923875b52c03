"""Build and update the API and lipid catalogues, and map their chemical spaces."""
