"""Reading, generating and storing vectors and labels."""
