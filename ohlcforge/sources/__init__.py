"""Reading tick tables, recorder file catalogues and store addresses."""
