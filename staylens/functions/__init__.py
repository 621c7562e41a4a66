"""Column expressions shared by the operators.  All run inside the JVM and
take part in whole-stage code generation; only ``cleaners`` runs Python, in
Arrow batches."""
