"""Customer satisfaction surveys: audience selection and scoring of contacts and agents."""
