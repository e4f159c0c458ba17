SELECT table_name, built, rejected, loaded FROM load_report
