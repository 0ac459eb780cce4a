"""Customer master data: the managed portfolio, authorised contacts and customer lines."""
