"""Who may do what in a database, and by which route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.closure import reachable

RIGHT = ["authority", "objectschema", "objectname", "objecttype"]
HOLDER = ["databasename", "holder", "holdertype"]


def authority_matrix(records: DataFrame, folder: str) -> DataFrame:
    """Per user and authority or object privilege, whether the user holds it directly, by a group, by PUBLIC, or by a role of these.

    What everyone may do has one row, that of PUBLIC (type G), and not one for each user; ``by_public`` of a user's row says that
    PUBLIC has that right too. Roles (type R) have rows for what was granted to them. Roles may hold roles; ``folder`` takes
    the steps of the walk along them. Object columns are null for authorities over the whole database.
    """
    members = records.where("kind = 'member'").select("databasename", "authid", "authidtype", "memberof", "memberoftype")
    granted = records.where("kind = 'grant'").select(
        "databasename", F.col("grantee").alias("holder"), F.col("granteetype").alias("holdertype"), "authority",
        *[F.lit(None).cast("string").alias(c) for c in RIGHT[1:]])
    granted = granted.unionByName(records.where("kind = 'privilege'").select(
        "databasename", F.col("authid").alias("holder"), F.col("authidtype").alias("holdertype"), F.col("privilege").alias("authority"),
        *RIGHT[1:])).distinct()

    in_roles = members.where("memberoftype = 'R'")
    roles = reachable(
        in_roles.where("authidtype <> 'R'").select("databasename", F.col("authid").alias("holder"),
                                                   F.col("authidtype").alias("holdertype"), F.col("memberof").alias("node")),
        in_roles.where("authidtype = 'R'").select("databasename", F.col("authid").alias("src"), F.col("memberof").alias("dst")),
        ["databasename"], folder)
    by_role = granted.where("holdertype = 'R'").select("databasename", F.col("holder").alias("node"), *RIGHT)
    rights = granted.where("holdertype <> 'R'").select(*HOLDER, *RIGHT, F.lit(False).alias("role")).unionByName(
        roles.join(by_role, ["databasename", "node"]).select(*HOLDER, *RIGHT, F.lit(True).alias("role")))

    users = granted.where("holdertype = 'U'").select("databasename", F.col("holder").alias("authid")).union(
        members.where("authidtype = 'U'").select("databasename", "authid")).distinct()
    acts_as = users.select("*", F.col("authid").alias("holder"), F.lit("U").alias("holdertype"), F.lit("user").alias("route")).union(
        members.where("authidtype = 'U' AND memberoftype = 'G'").select("databasename", "authid", "memberof", F.lit("G"), F.lit("group")))

    def held(route: str, role: bool):
        return F.coalesce(F.bool_or((F.col("route") == route) & (F.col("role") == role)), F.lit(False)).alias(f"by_{route}{'_role' if role else ''}")

    key = ["databasename", "authid", "authidtype", *RIGHT]
    of_public = (F.col("holder") == "PUBLIC") & (F.col("holdertype") == "G")
    everyone = rights.where(of_public).withColumn("route", F.lit("public")).groupBy("databasename", *RIGHT).agg(held("public", False), held("public", True))
    by_users = acts_as.join(rights.where(~of_public), HOLDER).groupBy("databasename", "authid", *RIGHT).agg(
        *[held(route, role) for role in (False, True) for route in ("user", "group")]).withColumn("authidtype", F.lit("U"))
    same = [by_users[c].eqNullSafe(everyone[c]) for c in ("databasename", *RIGHT)]
    public = ["by_public", "by_public_role"]
    by_users = by_users.join(everyone, same, "left").select(
        *[by_users[c] for c in by_users.columns], *[F.coalesce(everyone[c], F.lit(False)).alias(c) for c in public], F.lit(False).alias("by_role"))
    others = everyone.select("*", F.lit("PUBLIC").alias("authid"), F.lit("G").alias("authidtype"), F.lit(False).alias("by_role")).unionByName(
        granted.where("holdertype = 'R' AND holder IS NOT NULL").select("databasename", F.col("holder").alias("authid"), F.lit("R").alias("authidtype"), *RIGHT,
                                                 F.lit(True).alias("by_role")), allowMissingColumns=True)
    routes = ["by_user", "by_group", "by_public", "by_user_role", "by_group_role", "by_public_role", "by_role"]
    return by_users.unionByName(others, allowMissingColumns=True).select(*key, *[F.coalesce(c, F.lit(False)).alias(c) for c in routes])


def authority_holders(records: DataFrame, folder: str) -> DataFrame:
    """Every user, group and role that holds rights in a database: its own authorities and privileges, and all with its memberships.

    Memberships count over any number of steps. What everyone may do is told once, in the row of PUBLIC, and not with every
    user. ``folder`` takes the steps of the walk along memberships.
    """
    def name(authid: str, kind: str):
        return F.struct(F.col(authid).alias("name"), F.col(kind).alias("type"))

    everyone = F.struct(F.lit("PUBLIC").alias("name"), F.lit("G").alias("type"))
    grants = records.where("kind = 'grant'").select("databasename", name("grantee", "granteetype").alias("node"), "authority").dropna()
    privileges = records.where("kind = 'privilege'").select(
        "databasename", name("authid", "authidtype").alias("node"), "privilege", *RIGHT[1:]).dropna()
    own = F.struct("privilege", *RIGHT[1:]).alias("privilege")
    rights = grants.select("databasename", "node", "authority", F.lit(None).cast(privileges.select(own).schema[0].dataType).alias("privilege")).unionByName(
        privileges.select("databasename", "node", F.lit(None).cast("string").alias("authority"), own)).where(
        "node.name IS NOT NULL AND node.type IS NOT NULL").distinct()

    members = records.where("kind = 'member'").select("databasename", "authid", "authidtype", "memberof", "memberoftype").dropna().select(
        "databasename", name("authid", "authidtype").alias("src"), name("memberof", "memberoftype").alias("dst")).where(F.col("dst") != everyone)
    through = reachable(members.select("databasename", F.col("src").alias("holder"), F.col("dst").alias("node")), members, ["databasename"], folder)
    held = rights.select("databasename", F.col("node").alias("holder"), F.lit(True).alias("direct"), "authority", "privilege").unionByName(
        through.where(F.col("holder") != F.col("node")).join(rights, ["databasename", "node"]).select(
            "databasename", "holder", F.lit(False).alias("direct"), "authority", "privilege"))

    # One row per holder and right, so that a right held by many routes is counted once.
    each = held.groupBy("databasename", "holder", "authority", "privilege").agg(F.bool_or("direct").alias("direct"))
    directly = F.col("direct")
    return each.groupBy("databasename", "holder").agg(
        F.array_join(F.array_sort(F.collect_list(F.when(directly, F.col("authority")))), ",").alias("direct_authorities"),
        F.array_join(F.array_sort(F.collect_list("authority")), ",").alias("all_authorities"),
        F.count_if(directly & F.col("privilege").isNotNull()).alias("direct_privileges"),
        F.count("privilege").alias("all_privileges")).select(
        "databasename", F.col("holder.name").alias("holder"), F.col("holder.type").alias("holder_type"),
        "direct_authorities", "all_authorities", "direct_privileges", "all_privileges")
