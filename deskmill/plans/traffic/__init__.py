"""Call and chat traffic: caller identification, service mapping and first-contact resolution."""
