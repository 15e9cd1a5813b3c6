"""End-to-end jobs composed from the operators, one function per published table."""
